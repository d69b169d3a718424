"""Repository catalog jobs: load, current-row merge, and joins to the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import catalog as ops
from strata.operators import logs as log_ops
from strata.plans.common import REPO_CATALOG, materialize, mentions, raw_lines, repeated_logs
from strata.session import new_work_dir
from strata.sources.tables import latest_snapshot, write_snapshot, write_table


def catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_rows(raw_lines(spark, data_dir, REPO_CATALOG))


def load_catalog(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate catalog lines, write the typed table and the quarantine of
    rejected lines under out_dir, and return the typed table."""
    split = ops.split_catalog(lines).persist()
    try:
        write_table(split.where("reason IS NULL").select(*ops.CATALOG_COLUMNS), f"{out_dir}/catalog")
        write_table(
            split.where("reason IS NOT NULL").selectExpr("file", "line_no", "value AS line", "reason"),
            f"{out_dir}/catalog_quarantine",
        )
    finally:
        split.unpersist()
    return spark.read.parquet(f"{out_dir}/catalog")


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog rows with their repository key; rejects are quarantined."""
    return load_catalog(spark, raw_lines(spark, data_dir, REPO_CATALOG), new_work_dir(spark, "catalog_load"))


def upsert_catalog(spark: SparkSession, table_dir: str, rows: DataFrame) -> DataFrame:
    """Merge catalog rows into the current-row table at table_dir (new
    snapshot), and return the new current table."""
    prev = latest_snapshot(spark, table_dir)
    current = spark.read.parquet(prev) if prev else None
    path = write_snapshot(ops.merge_latest(current, rows), table_dir)
    return spark.read.parquet(path)


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per catalog id (not written; for downstream joins)."""
    return ops.merge_latest(None, catalog_rows(spark, data_dir))


def catalog_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-row table built by merging every catalog file into a fresh table."""
    return upsert_catalog(spark, new_work_dir(spark, "catalog_current"), catalog_rows(spark, data_dir))


def update_history(spark: SparkSession, table_dir: str, rows: DataFrame) -> DataFrame:
    """Merge catalog rows into the table of all versions at table_dir (new
    snapshot), and return every version with its period."""
    prev = latest_snapshot(spark, table_dir)
    merged = ops.merge_versions(spark.read.parquet(prev) if prev else None, rows)
    return ops.validity_periods(spark.read.schema(merged.schema).parquet(write_snapshot(merged, table_dir)))


def catalog_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Full history of every catalog repository.  Without a table to update, a new
    one is started from all files but the last, which is merged as an update."""
    rows = catalog_rows(spark, data_dir)
    if table_dir:
        return update_history(spark, table_dir, rows)
    table_dir, last = new_work_dir(spark, "catalog_history"), rows.agg(F.max("file")).first()[0]
    update_history(spark, table_dir, rows.where(F.col("file") < F.lit(last)))
    return update_history(spark, table_dir, rows.where(F.col("file") == F.lit(last)))


def catalog_version_at_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repository mention with the catalog entry as it was at the time of the mention."""
    narrow = mentions(spark, data_dir).select("file", "line_no", "download_id", "ts", "repo")
    return ops.versions_at_mentions(materialize(narrow), catalog_history(spark, data_dir))


def fork_family_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler activity per family of repositories connected by forks."""
    daily = log_ops.repo_daily_activity(log_ops.repo_mentions(repeated_logs(spark, data_dir)))
    totals = daily.groupBy("repo").agg(F.sum("n").alias("n"), F.sum("n_failed").alias("n_failed"))
    return ops.family_activity(ops.fork_families(materialize(current_catalog(spark, data_dir))), totals)


def catalog_log_join(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    """All catalog/mention pairs on equal repo; with null_safe, rows whose address
    names no repository pair up too.  The mentions are materialized once, because
    the join reads them to count hot keys as well."""
    m = materialize(
        mentions(spark, data_dir, keep_null=null_safe).select("repo", "file", "line_no", "download_id", "ts", "rest")
    )
    return ops.catalog_log_join(catalog_rows(spark, data_dir), m, null_safe)


def catalog_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined-row and failure-message counts; the catalog is validated and its
    rejects quarantined on the way."""
    cat = load_catalog(spark, raw_lines(spark, data_dir, REPO_CATALOG), new_work_dir(spark, "catalog_join_report"))
    return ops.join_counts(cat, mentions(spark, data_dir))


def language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.join_counts(catalog_rows(spark, data_dir), mentions(spark, data_dir), by=["language"])


def unknown_repo_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unknown_repos(log_ops.repo_counts(mentions(spark, data_dir)), catalog_rows(spark, data_dir))


def catalog_repos_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repos_without_activity(current_catalog(spark, data_dir), mentions(spark, data_dir))


def catalog_fork_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fork_counts(current_catalog(spark, data_dir))


def catalog_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.language_counts(current_catalog(spark, data_dir))
