"""Crawler activity with subtotals, and distinct repositories from daily summaries."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import logline as L
from strata.operators.logs import computed, once

DIMENSIONS = ["day", "download_id", "retrieval_stage"]
#: log2 of a sketch's buckets; the relative standard error is about 0.6 per cent.
SKETCH_BITS = 14


def activity_cube(logs: DataFrame) -> DataFrame:
    """Records, failed requests and distinct repositories for every combination of day, client and
    stage, and for all their subtotals; null stands for 'all'.

    Records are first counted by dimensions and repository, so the subtotals are
    built from those counts and not from the records.  Each subset of the dimensions
    is summed up on its own: a cube would hold every count eight times in one task."""
    rest = F.col("rest")
    repo = F.when(L.mentions_repo(rest), L.repo_key(rest))
    failed = L.is_http_request(F.col("retrieval_stage"), rest) & L.is_failed_request(rest)
    rows = once(
        computed(logs, repo=repo), day=L.utc_date(F.col("ts")), download_id=F.col("download_id"),
        retrieval_stage=F.col("retrieval_stage"), repo=F.col("repo"), failed=failed,
    )
    counted = rows.groupBy(*DIMENSIONS, "repo").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failed"))
    sums = [F.sum("n").alias("n_records"), F.sum("failed").alias("n_failed")]
    # With all dimensions, each repository has a single count.
    repos = {True: F.count("repo").alias("n_repos"), False: F.count_distinct("repo").alias("n_repos")}
    subsets = [kept for size in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, size)]
    parts = [counted.groupBy(*kept).agg(*sums, repos[len(kept) == len(DIMENSIONS)]).select(
        *[(F.col(d) if d in kept else F.lit(None).cast(counted.schema[d].dataType)).alias(d) for d in DIMENSIONS], "n_records", "n_failed", "n_repos"
    ) for kept in subsets]
    return reduce(DataFrame.union, parts).where(F.col("n_records").isNotNull())


def daily_repo_sketches(mentions: DataFrame) -> DataFrame:
    """(day, sketch): one small summary of the repositories mentioned on each day."""
    return mentions.groupBy(L.utc_date(F.col("ts")).alias("day")).agg(F.hll_sketch_agg("repo", F.lit(SKETCH_BITS)).alias("sketch"))


def rolling_distinct(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimated distinct values on each day and the ``days`` - 1 calendar days before it."""
    covers = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    merged = sketches.select(covers, "sketch").groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.join(sketches.select("day"), "day", "left_semi").select("day", _estimate("sketch"))


def distinct_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct values from one day to another, both included: one row, 0 without such days."""
    part = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return part.agg(F.hll_union_agg("sketch").alias("sketch")).select(_estimate("sketch"))


def _estimate(sketch: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_est")
