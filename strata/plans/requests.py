"""Jobs over the crawlers' API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import logs as log_ops
from strata.operators import requests as ops
from strata.plans.common import API_CLIENT_LOG, materialize, raw_lines, repeated_logs
from strata.plans.logs import repo_daily_activity
from strata.sources.lines import with_value


def api_endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and mean latency per kind of API endpoint."""
    return ops.endpoint_report(repeated_logs(spark, data_dir))


def repo_recrawl_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories to fetch again: their requests have failed since the last success.
    The narrow request rows are kept, since successes and failures both read them."""
    return ops.open_failures(materialize(ops.repo_requests(repeated_logs(spark, data_dir))))


def repo_failure_spikes(spark: SparkSession, data_dir: str, days: int = 7, factor: float = 2, min_failed: int = 3) -> DataFrame:
    """Repositories whose daily failures jump above their trailing mean."""
    return ops.failure_spikes(repo_daily_activity(spark, data_dir), days, factor, min_failed)


def client_token_outages(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Outages of single access tokens in the API client's own log."""
    records = log_ops.valid_records(with_value(raw_lines(spark, data_dir, API_CLIENT_LOG)), dedupe=False)
    return ops.token_outages(ops.token_failures(records), threshold)


def outage_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of different clients at the same time, which point to the API rather than to a client."""
    return ops.overlapping_outages(materialize(client_token_outages(spark, data_dir)))
