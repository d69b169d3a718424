"""Structured Streaming versions of the log and clustering jobs."""
