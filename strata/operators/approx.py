"""Approximate statistics that stay one aggregation pass.

All use Spark's mergeable aggregate states (HyperLogLog++ sketches and
Greenwald-Khanna quantile summaries), so partial aggregation happens before
the shuffle and memory per group is bounded by the sketch size, not by the
group's row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import logline as L

# Relative standard deviation of the HyperLogLog++ estimates: 1%, so a 5%
# error bound sits at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most m / 10000.
QUANTILE_ACCURACY = 10000


def distinct_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(value, DISTINCT_RSD).cast("double").alias("n_est"))


def hourly_distinct(logs: DataFrame, value: str) -> DataFrame:
    return logs.groupBy(L.truncate_seconds(F.col("ts"), 3600).alias("window_start")).agg(
        F.approx_count_distinct(value, DISTINCT_RSD).cast("double").alias("n_est")
    )


def latency_quantiles(requests: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile of 'Total: N ms' per client."""
    lat = F.regexp_extract(F.col("rest"), r"Total: ([0-9]+) ms", 1)
    q = F.percentile_approx("latency", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), QUANTILE_ACCURACY)
    return (
        requests.select("download_id", F.when(lat != "", lat.try_cast("decimal(38,0)")).cast("double").alias("latency"))
        .where(F.col("latency").isNotNull())
        .groupBy("download_id")
        .agg(F.count(F.lit(1)).alias("m"), q.alias("q"))
        .select("download_id", "m", *[F.get("q", i).alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows.

    Counting is one aggregation with map-side combine: each task emits one
    (key, partial count) per distinct key it saw, so a key holding a third of
    all rows costs one shuffled row per task.  The total row count is a scalar
    subquery over the same aggregated counts.  Counts are exact, which
    satisfies any tolerance on the estimate."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est"))
    return counts.where(F.col("n_est") >= F.lit(share) * total.scalar())
