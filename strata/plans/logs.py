"""Crawler log queries: parsing, counts, rankings and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import approx as approx_ops
from strata.operators import logs as ops
from strata.plans.common import CRAWLER_LOG, log_values, mentions, raw_lines, repeated_logs, valid_logs
from strata.sources.lines import LINE_KEY, dedupe_lines, nonempty_lines

LOG_OUT = ops.LOG_COLUMNS


def log_nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty line once, one trailing CR removed."""
    return nonempty_lines(raw_lines(spark, data_dir, CRAWLER_LOG))


def log_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-empty lines; malformed ones as all-null records."""
    lines = log_values(spark, data_dir).where(F.length("value") > 0)
    return ops.parse_strict(lines)


def log_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-empty lines with whatever leading pieces they have."""
    lines = log_values(spark, data_dir).where(F.length("value") > 0)
    return ops.parse_lenient(lines)


def log_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-empty lines, malformed ones included."""
    keys = log_values(spark, data_dir).where(F.length("value") > 0).select(*LINE_KEY)
    return ops.count_rows(dedupe_lines(keys))


def _well_formed_fields(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Projected well-formed records, deduplicated on the line key only after
    narrowing to the needed columns."""
    v = ops.split_lines(log_values(spark, data_dir)).where(F.col("ts").isNotNull() & F.col("rest").isNotNull())
    return dedupe_lines(v.select(*LINE_KEY, *cols))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.level_counts(_well_formed_fields(spark, data_dir, "debug_level"))


def log_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stage_counts(_well_formed_fields(spark, data_dir, "retrieval_stage"))


def log_stage_repo_row_count(spark: SparkSession, data_dir: str, stage: str = "api_client.rb") -> DataFrame:
    return ops.stage_repo_row_count(_well_formed_fields(spark, data_dir, "retrieval_stage", "rest"), stage)


def log_http_requests(spark: SparkSession, data_dir: str, failed_only: bool = False) -> DataFrame:
    return ops.http_requests(valid_logs(spark, data_dir), failed_only).select(*LOG_OUT)


def log_repo_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mentions(spark, data_dir).select(
        "file", "line_no", "download_id", "ts", "debug_level", "retrieval_stage", "rest", "repo"
    )


def log_repo_mentions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return mentions(spark, data_dir, strict=True).select("file", "line_no", "download_id", "ts", "rest", "repo")


def client_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.client_request_counts(repeated_logs(spark, data_dir))


def client_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.client_failure_rates(ops.client_request_counts(repeated_logs(spark, data_dir)))


def log_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_activity(repeated_logs(spark, data_dir))


def repo_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repo_counts(ops.repo_mentions(repeated_logs(spark, data_dir)))


def client_distinct_repos(spark: SparkSession, data_dir: str, client: str = "crawler-13") -> DataFrame:
    return ops.client_distinct_repos(ops.repo_mentions(repeated_logs(spark, data_dir)), client)


def top_client_http(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return ops.top_k(ops.client_request_counts(repeated_logs(spark, data_dir)), "download_id", "n_requests", k)


def top_client_failed(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return ops.top_k(ops.failed_counts(repeated_logs(spark, data_dir)), "download_id", "n", k)


def top_repo(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return ops.top_k(ops.repo_counts(ops.repo_mentions(repeated_logs(spark, data_dir))), "repo", "n", k)


def log_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quarantine_report(raw_lines(spark, data_dir, CRAWLER_LOG))


def failed_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.failed_status_counts(repeated_logs(spark, data_dir))


def daily_client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_client_activity(repeated_logs(spark, data_dir))


def repo_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repo_daily_activity(ops.repo_mentions(repeated_logs(spark, data_dir)))


def api_quota_low_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.api_quota_low_points(valid_logs(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_line_report(valid_logs(spark, data_dir))


def approx_distinct_repos_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ops.distinct_per_group(ops.repo_mentions(repeated_logs(spark, data_dir)), "download_id", "repo")


def approx_hourly_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ops.hourly_distinct(repeated_logs(spark, data_dir), "download_id")


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ops.latency_quantiles(ops.http_requests(valid_logs(spark, data_dir)))


def approx_heavy_repos(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    return approx_ops.heavy_hitters(mentions(spark, data_dir), "repo", share)
