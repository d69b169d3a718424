"""Clustering jobs over the measurement CSV lines and over crawler clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cluster as ops
from strata.operators import labels
from strata.plans.common import MEASUREMENTS, materialize, raw_lines, valid_logs
from strata.session import new_work_dir
from strata.sources.tables import write_table

POINT_ID = ["file", "line_no"]
# Stages whose shares describe a crawler client, in feature order.
CLIENT_STAGES = ["api_client.rb", "retriever.rb", "persister.rb", "event_loop.rb", "geocoder.rb", "queue.rb"]


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.points(raw_lines(spark, data_dir, MEASUREMENTS))


def feature_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with ids; header names checked; rejected lines quarantined."""
    lines = raw_lines(spark, data_dir, MEASUREMENTS)
    ops.header_names(lines)
    out = new_work_dir(spark, "feature_load")
    write_table(ops.point_rejects(lines), f"{out}/measurement_quarantine")
    write_table(ops.points(lines), f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = raw_lines(spark, data_dir, MEASUREMENTS)
    return ops.feature_summary(ops.points(lines), ops.header_names(lines))


def kmeans_init(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    return ops.init_centroids(_points(spark, data_dir), k, seed, POINT_ID)


def _init_list(pts: DataFrame, k: int, seed: int, id_cols: list[str]) -> list[list[float]]:
    return ops.collect_centroids(ops.init_centroids(pts, k, seed, id_cols))


def kmeans_distances(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    pts = _points(spark, data_dir)
    return ops.distances(pts, _init_list(pts, k, seed, POINT_ID), POINT_ID)


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    pts = _points(spark, data_dir)
    return ops.assign(pts, _init_list(pts, k, seed, POINT_ID), POINT_ID)


def kmeans_update(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    pts = _points(spark, data_dir)
    return ops.update(pts, _init_list(pts, k, seed, POINT_ID))


def fit_points(
    pts: DataFrame, k: int, seed: int, id_cols: list[str], max_iter: int = 500, model_dir: str | None = None
) -> ops.KMeansResult:
    cached = ops.cache_points(pts)
    try:
        return ops.fit(cached, _init_list(cached, k, seed, id_cols), max_iter, model_dir)
    finally:
        cached.unpersist()


def kmeans_fit(
    spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 500, seed: int = 42, model_dir: str | None = None
) -> DataFrame:
    """Fitted centroids with sizes, costs and the number of updates.  The
    model is saved under model_dir (a fresh folder by default) and a rerun
    with the same folder resumes from the last saved centroids."""
    model_dir = model_dir or new_work_dir(spark, "kmeans_model")
    res = fit_points(_points(spark, data_dir), k, seed, POINT_ID, max_iter, model_dir)
    return ops.fit_result_frame(spark, res)


def _fitted_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42):
    """Points, parsed once and written, and the clusters fitted to them."""
    pts = materialize(_points(spark, data_dir))
    return pts, fit_points(pts, k, seed, POINT_ID)


def kmeans_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, res = _fitted_assignment(spark, data_dir)
    near = ops.nearest(F.col("features"), res.centroids)
    return pts.select(near["cluster"].alias("cluster"), "label").groupBy("cluster", "label").agg(
        F.count(F.lit(1)).alias("n")
    )


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(range(2, 9))) -> DataFrame:
    pts = ops.cache_points(_points(spark, data_dir))
    try:
        rows = []
        for k in ks:
            res = ops.fit(pts, _init_list(pts, k, 42, POINT_ID), 500)
            if res.centroids:
                rows.append((k, float(sum(res.costs)), res.iterations))
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, iterations int")


def _projected_points(pts: DataFrame, res: ops.KMeansResult, basis: ops.PcaBasis) -> DataFrame:
    near = ops.nearest(F.col("features"), res.centroids)
    pcs = ops.project(F.col("features"), basis)
    return pts.select("file", "line_no", near["cluster"].alias("cluster"), *[c.alias(f"pc{i + 1}") for i, c in enumerate(pcs)])


def _projected_centroids(spark: SparkSession, res: ops.KMeansResult, basis: ops.PcaBasis) -> DataFrame:
    cdf = ops.centroid_frame(spark, res.centroids)
    pcs = ops.project(F.col("centroid"), basis)
    return cdf.select("cluster", *[c.alias(f"pc{i + 1}") for i, c in enumerate(pcs)])


def pca_project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, res = _fitted_assignment(spark, data_dir)
    return _projected_points(pts, res, ops.pca_basis(pts))


def pca_project_centroids(spark: SparkSession, data_dir: str, own_axes: bool = False) -> DataFrame:
    """Centroids on the points' principal components, so both fit in one picture;
    with own_axes, on components fitted to the centroids alone."""
    pts, res = _fitted_assignment(spark, data_dir)
    fitted_to = ops.centroid_frame(spark, res.centroids).withColumnRenamed("centroid", "features") if own_axes else pts
    return _projected_centroids(spark, res, ops.pca_basis(fitted_to))


def kmeans_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the measurements into five groups and project points and
    centroids onto three principal components; both tables are written, the
    rejected lines quarantined, and the projected points returned."""
    lines = raw_lines(spark, data_dir, MEASUREMENTS)
    out = new_work_dir(spark, "kmeans_projection")
    write_table(ops.point_rejects(lines), f"{out}/measurement_quarantine")
    pts = materialize(ops.points(lines))
    res = fit_points(pts, 5, 42, POINT_ID, 500, f"{out}/model")
    basis = ops.pca_basis(pts)
    write_table(_projected_centroids(spark, res, basis), f"{out}/projected_centroids")
    write_table(_projected_points(pts, res, basis), f"{out}/projected_points")
    return spark.read.parquet(f"{out}/projected_points")


def client_stage_points(logs: DataFrame) -> DataFrame:
    """Per client, the share of its records in each of the six stages."""
    shares = [
        (F.count_if(F.col("retrieval_stage") == F.lit(s)).cast("double") / F.count(F.lit(1)).cast("double"))
        for s in CLIENT_STAGES
    ]
    agg = logs.groupBy("download_id").agg(*[x.alias(f"s{i}") for i, x in enumerate(shares)])
    return agg.select("download_id", F.array(*[F.col(f"s{i}") for i in range(len(CLIENT_STAGES))]).alias("features"))


def client_activity_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    pts = client_stage_points(valid_logs(spark, data_dir))
    res = fit_points(pts, k, seed, ["download_id"])
    near = ops.nearest(F.col("features"), res.centroids)
    return pts.select("download_id", "features", near["cluster"].alias("cluster"))


def site_prediction(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The site that each point's measurements suggest, learned from all other points.
    The model is saved under model_dir, for ``labels.predict`` on later points."""
    site = F.nullif(F.lower(F.trim("label")), F.lit(""))
    pts = materialize(_points(spark, data_dir).select("file", "line_no", "features", site.alias("site")))
    path = model_dir or new_work_dir(spark, "site_model")
    write_table(labels.learn(pts), path)
    return labels.predict(pts, spark.read.parquet(path)).select("file", "line_no", "site", "predicted")
