"""Readers for raw line tables and the typed tables derived from them."""
