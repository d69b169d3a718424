"""Scoring arriving measurement lines against stored k-means centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cluster as ops
from strata.sources.tables import latest_snapshot
from strata.streaming.logstream import _run


def load_model(spark: SparkSession, model_dir: str) -> list[list[float]]:
    """Read the stored centroids once (k rows) for use as literals."""
    snap = latest_snapshot(spark, model_dir)
    if snap is None:
        raise FileNotFoundError(f"no saved k-means model under {model_dir}")
    return ops.collect_centroids(spark.read.parquet(snap))


def run_scoring(stream: DataFrame, centroids: list[list[float]], out_dir: str) -> None:
    """Parse arriving lines as points and append (file, line_no, cluster, dist2);
    unparsable lines give no row.  The centroids are literals in the plan, so
    the model is read once, not per batch."""
    pts = ops.points(stream)
    scored = ops.assign(pts, centroids, ["file", "line_no"])
    _run(scored.writeStream.format("parquet").option("path", f"{out_dir}/scores"), f"{out_dir}/_checkpoint")


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/scores").select("file", "line_no", "cluster", F.col("dist2"))
