"""Lloyd's k-means and PCA projection over a table of points.

Points are rows with identifying columns and ``features ARRAY<DOUBLE>``.
Only model-sized data reaches the driver: k centroids of d values per
iteration, the d-vector mean and the d x d covariance.  Distances are
unrolled into plain arithmetic against literal centroids, so assignment runs
inside whole-stage code generation with no join and no shuffle; each update
is a single aggregation to k groups with map-side partial sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.lines import strip_cr
from strata.sources.tables import latest_snapshot, write_snapshot

# A field counts as a number when, trimmed of spaces, it is an optional sign,
# digits with an optional fraction (or a bare fraction).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


# --- reading ---------------------------------------------------------------


def split_measurements(lines: DataFrame, n_features: int = 6) -> DataFrame:
    """(file, line_no, line) -> features and label, with a rejection reason.
    Line 1 of each file is its header and is skipped."""
    f = F.split(strip_cr(F.col("line")), ",", -1)
    staged = lines.where(F.col("line_no") != 1).select(
        "file", "line_no", strip_cr(F.col("line")).alias("value"), f.alias("_f")
    )
    nums = []
    for k in range(n_features):
        t = F.trim(F.get(F.col("_f"), k))
        nums.append(F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))
    feats = F.array(*nums)
    typed = staged.select(
        "file", "line_no", "value", F.size("_f").alias("_nf"), feats.alias("features"),
        F.get(F.col("_f"), n_features).alias("label"),
    )
    bad_num = F.exists(F.col("features"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    reason = F.when(F.col("_nf") != n_features + 1, F.lit("fields")).when(bad_num, F.lit("number"))
    return typed.withColumn("reason", reason)


def points(lines: DataFrame, n_features: int = 6) -> DataFrame:
    return split_measurements(lines, n_features).where(F.col("reason").isNull()).select(
        "file", "line_no", "features", "label"
    )


def point_rejects(lines: DataFrame, n_features: int = 6) -> DataFrame:
    return split_measurements(lines, n_features).where(F.col("reason").isNotNull()).select(
        "file", "line_no", F.col("value").alias("line"), "reason"
    )


def header_names(lines: DataFrame, n_features: int = 6) -> list[str]:
    """Feature names from the header lines (line 1 of each file); all files
    must agree.  A second header text is enough to tell that they don't."""
    heads = [r[0] for r in lines.where(F.col("line_no") == 1).select(strip_cr(F.col("line"))).distinct().take(2)]
    if len(heads) != 1:
        raise ValueError(f"files need one common header, found for example {heads!r}")
    names = heads[0].split(",")
    return [n.strip() for n in names[:n_features]]


def feature_summary(pts: DataFrame, names: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per feature, in one pass."""
    aggs = []
    for k, _ in enumerate(names):
        x = F.get(F.col("features"), k)
        aggs += [F.mean(x).alias(f"mean{k}"), F.stddev_samp(x).alias(f"sd{k}"), F.min(x).alias(f"min{k}"), F.max(x).alias(f"max{k}")]
    wide = pts.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(f"mean{k}").alias("mean"), F.col(f"sd{k}").alias("stddev"),
                 F.col(f"min{k}").alias("min"), F.col(f"max{k}").alias("max"))
        for k, name in enumerate(names)
    ])
    return wide.select("n", F.inline(rows)).select("name", "n", "mean", "stddev", "min", "max")


# --- k-means ----------------------------------------------------------------


def init_order(seed: int, id_cols: list[str]) -> Column:
    """Hex MD5 of 'seed:id1:id2...' (UTF-8): a seeded, repeatable shuffle key."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in id_cols]
    return F.md5(F.concat_ws(":", *parts))


def init_centroids(pts: DataFrame, k: int, seed: int, id_cols: list[str]) -> DataFrame:
    """The first k points in seeded hash order become clusters 0..k-1 (a
    per-task top-k; no global sort)."""
    first = pts.orderBy(init_order(seed, id_cols), *[F.col(c) for c in id_cols]).limit(k)
    from pyspark.sql.window import Window

    w = Window.orderBy(init_order(seed, id_cols), *[F.col(c) for c in id_cols])
    return first.select((F.row_number().over(w) - 1).cast("int").alias("cluster"), F.col("features").alias("centroid"), *id_cols)


def _dist2_sql(features: str, centroid: list[float]) -> str:
    """Squared distance to one centroid as unrolled SQL arithmetic; written as
    text so a large k x d expression costs one call to build, and it runs
    inside whole-stage code generation."""
    terms = []
    for k, c in enumerate(centroid):
        diff = f"(element_at({features}, {k + 1}) - CAST({float(c)!r} AS DOUBLE))"
        terms.append(f"{diff} * {diff}")
    return "(" + " + ".join(terms) + ")"


def nearest(features: Column | str, centroids: list[list[float]]) -> Column:
    """struct(dist2, cluster) of the nearest centroid, null without centroids;
    ties to the lowest cluster (struct order compares dist2, then cluster)."""
    name = features if isinstance(features, str) else "features"
    cands = ", ".join(
        f"named_struct('dist2', {_dist2_sql(name, c)}, 'cluster', {j})" for j, c in enumerate(centroids)
    )
    return F.expr(f"array_min(CAST(array({cands}) AS array<struct<dist2: double, cluster: int>>))")


def distances(pts: DataFrame, centroids: list[list[float]], id_cols: list[str]) -> DataFrame:
    """One row per (point, cluster) with the squared distance (k literal centroids)."""
    cands = ", ".join(
        f"named_struct('cluster', {j}, 'dist2', {_dist2_sql('features', c)})" for j, c in enumerate(centroids)
    )
    return pts.select(*id_cols, F.inline(F.expr(f"CAST(array({cands}) AS array<struct<cluster: int, dist2: double>>)")))


def assign(pts: DataFrame, centroids: list[list[float]], id_cols: list[str]) -> DataFrame:
    near = nearest(F.col("features"), centroids)
    return pts.select(*id_cols, near["cluster"].alias("cluster"), near["dist2"].alias("dist2"))


def collect_centroids(cdf: DataFrame) -> list[list[float]]:
    """k centroids to the driver, ordered by cluster (model-sized)."""
    rows = cdf.select("cluster", "centroid").orderBy("cluster").collect()
    return [list(map(float, r.centroid)) for r in rows]


def _cluster_sums(pts: DataFrame, current: list[list[float]], previous: list[list[float]] | None, d: int):
    """One pass: per cluster of the current assignment, point count, per-
    dimension sums and cost, plus how many points changed cluster since the
    previous centroids' assignment."""
    near = nearest("features", current)
    cols = [near["cluster"].alias("cluster"), near["dist2"].alias("dist2"), "features"]
    if previous is not None:
        cols.append(nearest("features", previous)["cluster"].alias("prev"))
    staged = pts.select(*cols)
    changed = F.count_if(F.col("cluster") != F.col("prev")) if previous is not None else F.lit(0)
    aggs = [F.count(F.lit(1)).alias("size"), F.sum("dist2").alias("cost"), changed.alias("changed")]
    aggs += [F.sum(F.get(F.col("features"), k)).alias(f"s{k}") for k in range(d)]
    return staged.groupBy("cluster").agg(*aggs).collect()


@dataclass
class KMeansResult:
    centroids: list[list[float]]
    sizes: list[int]
    costs: list[float]
    iterations: int


def _save_state(spark, model_dir, centroids, previous, iterations, init):
    rows = [
        (j, [float(x) for x in c], [float(x) for x in previous[j]] if previous else None, iterations, [float(x) for x in init[j]])
        for j, c in enumerate(centroids)
    ]
    df = spark.createDataFrame(rows, "cluster int, centroid array<double>, previous array<double>, iterations int, init array<double>")
    write_snapshot(df.coalesce(1), model_dir)


def _load_state(spark, model_dir, init):
    """Saved state of a fit from the same initial centroids; None if there is none."""
    snap = latest_snapshot(spark, model_dir)
    if snap is None:
        return None
    rows = spark.read.parquet(snap).orderBy("cluster").collect()
    if not rows or "init" not in rows[0] or [list(r.init) for r in rows] != [[float(x) for x in c] for c in init]:
        return None
    cur = [list(r.centroid) for r in rows]
    prev = [list(r.previous) for r in rows] if rows[0].previous is not None else None
    return cur, prev, rows[0].iterations


def fit(
    pts: DataFrame,
    init: list[list[float]],
    max_iter: int = 500,
    model_dir: str | None = None,
    save_every: int = 10,
) -> KMeansResult:
    """Lloyd's iterations from the given centroids.

    Repeat: assign; stop when no point changed cluster since the previous
    assignment; else replace each centroid by its points' mean (an empty
    cluster keeps its centroid); stop after max_iter updates.  Each iteration
    is one Spark job over the cached points whose shuffle is k rows per task.
    With model_dir, the centroids are saved every ``save_every`` updates and
    at the end, and a rerun from the same initial centroids resumes from the
    last saved state; with others it starts anew.  Without points there are no
    centroids, and the model is empty."""
    spark = pts.sparkSession
    if not init:
        if model_dir:
            _save_state(spark, model_dir, [], None, 0, [])
        return KMeansResult([], [], [], 0)
    d = len(init[0])
    current, previous, iterations = [[float(x) for x in c] for c in init], None, 0
    if model_dir:
        state = _load_state(spark, model_dir, init)
        if state:
            current, previous, iterations = state
    while True:
        rows = _cluster_sums(pts, current, previous, d)
        by_cluster = {r.cluster: r for r in rows}
        changed = sum(r.changed for r in rows)
        if (previous is not None and changed == 0) or iterations >= max_iter:
            break
        new = []
        for j, c in enumerate(current):
            r = by_cluster.get(j)
            new.append([r[f"s{k}"] / r.size for k in range(d)] if r is not None and r.size > 0 else list(c))
        previous, current, iterations = current, new, iterations + 1
        if model_dir and iterations % save_every == 0:
            _save_state(spark, model_dir, current, previous, iterations, init)
    if model_dir:
        _save_state(spark, model_dir, current, previous, iterations, init)
    sizes = [int(by_cluster[j].size) if j in by_cluster else 0 for j in range(len(current))]
    costs = [float(by_cluster[j].cost) if j in by_cluster else 0.0 for j in range(len(current))]
    return KMeansResult(current, sizes, costs, iterations)


def fit_result_frame(spark, res: KMeansResult) -> DataFrame:
    rows = [(j, c, res.sizes[j], res.costs[j], res.iterations) for j, c in enumerate(res.centroids)]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, size bigint, cost double, iterations int")


def centroid_frame(spark, centroids: list[list[float]]) -> DataFrame:
    return spark.createDataFrame([(j, c) for j, c in enumerate(centroids)], "cluster int, centroid array<double>")


def update(pts: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """One update step: new centroid = mean of assigned points; empty clusters
    keep their centroid with size 0."""
    centroids = [[float(x) for x in c] for c in centroids]
    d = len(centroids[0]) if centroids else 0
    rows = {r.cluster: r for r in _cluster_sums(pts, centroids, None, d)} if centroids else {}
    out = []
    for j, c in enumerate(centroids):
        r = rows.get(j)
        if r is not None and r.size > 0:
            out.append((j, [r[f"s{k}"] / r.size for k in range(d)], int(r.size)))
        else:
            out.append((j, list(c), 0))
    return pts.sparkSession.createDataFrame(out, "cluster int, centroid array<double>, size bigint")


def cache_points(pts: DataFrame) -> DataFrame:
    """Keep the parsed points across iterations (recomputed from the scan if
    an executor holding them is lost)."""
    return pts.persist(StorageLevel.MEMORY_AND_DISK)


# --- PCA --------------------------------------------------------------------


@dataclass
class PcaBasis:
    mean: list[float]
    components: list[list[float]]


def pca_basis(pts: DataFrame, n_components: int = 3) -> PcaBasis:
    """Mean and top principal axes of the points.  Two passes: the mean, then
    the d x d covariance of the centred points (both model-sized); the
    eigendecomposition runs on the driver.  Each axis is signed so that its
    largest-magnitude entry is positive.  Without points the axes are empty."""
    first = pts.select("features").first()
    if first is None:
        return PcaBasis([], [[]] * n_components)
    d = len(first.features)
    mrow = pts.agg(*[F.mean(F.get(F.col("features"), k)).alias(f"m{k}") for k in range(d)]).first()
    mean = [float(mrow[f"m{k}"]) for k in range(d)]
    cen = [F.get(F.col("features"), k) - F.lit(mean[k]) for k in range(d)]
    aggs = [F.sum(cen[a] * cen[b]).alias(f"c{a}_{b}") for a in range(d) for b in range(a, d)]
    crow = pts.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    cov = np.zeros((d, d))
    for a in range(d):
        for b in range(a, d):
            cov[a, b] = cov[b, a] = crow[f"c{a}_{b}"] / max(crow["n"] - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n_components]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(x) for x in v])
    return PcaBasis(mean, comps)


def project(features: Column, basis: PcaBasis) -> list[Column]:
    out = []
    for comp in basis.components:
        terms = [(F.get(features, k) - F.lit(basis.mean[k])) * F.lit(comp[k]) for k in range(len(comp))]
        out.append(sum(terms, F.lit(0.0)))
    return out
