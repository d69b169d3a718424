"""Shared input plumbing for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import logs as ops
from strata.session import ensure_utc, storage_root, table_path
from strata.sources.lines import read_lines, with_value

CRAWLER_LOG = "crawler_log"
API_CLIENT_LOG = "api_client_log"
REPO_CATALOG = "repo_catalog_csv"
SENTENCES = "sentence_tsv"
MATRIX = "matrix_tsv"
MEASUREMENTS = "measurement_csv"


def raw_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ensure_utc(spark)
    return read_lines(spark, table_path(data_dir, table))


def log_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler log lines as (file, line_no, value), copies not yet removed."""
    return with_value(raw_lines(spark, data_dir, CRAWLER_LOG))


def valid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of the crawler log, one per (file, line_no)."""
    return ops.valid_records(log_values(spark, data_dir))


def mentions(spark: SparkSession, data_dir: str, strict: bool = False, keep_null: bool = False) -> DataFrame:
    """Repository mentions of the valid records, one per (file, line_no)."""
    return ops.repo_mentions(valid_logs(spark, data_dir), strict=strict, keep_null=keep_null)


def repeated_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records as read, repeated lines included, for jobs that remove them
    after narrowing or that don't mind them."""
    return ops.valid_records(log_values(spark, data_dir), dedupe=False)


def materialize(df: DataFrame) -> DataFrame:
    """Write df once to the shared checkpoint folder and cut its lineage, for
    inputs that a plan reads more than once (and to survive executor loss
    without recomputing the scan)."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
