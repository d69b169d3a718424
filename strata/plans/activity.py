"""Jobs that sum up the crawlers' activity: subtotals, daily summaries and message templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import activity as ops
from strata.operators.logs import repo_mentions
from strata.operators.templates import message_templates
from strata.plans.common import materialize, repeated_logs, valid_logs
from strata.session import new_work_dir
from strata.sources.tables import write_table


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity by day, client and stage with all subtotals, as the table behind a dashboard."""
    return ops.activity_cube(repeated_logs(spark, data_dir))


def write_repo_sketches(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Store one summary per day of the repositories mentioned, and return them."""
    # A repeated line changes no set of repositories, so repeated lines stay.
    write_table(ops.daily_repo_sketches(repo_mentions(repeated_logs(spark, data_dir))), path)
    return spark.read.parquet(path)


def rolling_active_repos(spark: SparkSession, data_dir: str, days: int = 7, sketches: DataFrame | None = None) -> DataFrame:
    """Estimated distinct repositories in the week up to each day, from stored daily summaries."""
    sketches = sketches or write_repo_sketches(spark, data_dir, new_work_dir(spark, "repo_sketches"))
    return ops.rolling_distinct(sketches, days)


def log_message_templates(spark: SparkSession, data_dir: str, one_in: int = 50) -> DataFrame:
    """Kinds of log messages, how often they occur and since when."""
    return message_templates(materialize(valid_logs(spark, data_dir).select("retrieval_stage", "rest", "ts")), one_in)
