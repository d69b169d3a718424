"""k-means and PCA against hand cases and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import cluster as ops
from strata.plans import cluster as plans


def _pts(spark, rows):
    return spark.createDataFrame(
        [("f", i + 1, [float(x) for x in r], "x") for i, r in enumerate(rows)],
        "file string, line_no bigint, features array<double>, label string",
    )


def test_assign_and_update_hand_case(spark):
    pts = _pts(spark, [(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)])
    got = sorted((r.line_no, r.cluster, r.dist2) for r in ops.assign(pts, [[0, 0], [10, 0]], ["file", "line_no"]).collect())
    assert [(c, d) for _, c, d in got] == [(0, 0.0), (0, 4.0), (1, 0.0), (1, 4.0), (0, 26.0)]  # tie to cluster 0
    upd = {r.cluster: (r.centroid, r.size) for r in ops.update(pts, [[0, 0], [10, 0]]).collect()}
    assert upd[0][1] == 3 and np.allclose(upd[0][0], [5 / 3, 1]) and upd[1] == ([10.0, 1.0], 2)


def test_empty_cluster_keeps_centroid(spark):
    pts = _pts(spark, [(0, 0), (1, 0)])
    upd = {r.cluster: (r.centroid, r.size) for r in ops.update(pts, [[0, 0], [100, 100]]).collect()}
    assert upd[1] == ([100.0, 100.0], 0)


def _numpy_lloyd(x, c, max_iter=500):
    prev, it = None, 0
    while True:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        if (prev is not None and (a == prev).all()) or it >= max_iter:
            return c, a, it
        newc = c.copy()
        for j in range(len(c)):
            if (a == j).any():
                newc[j] = x[a == j].mean(axis=0)
        prev, c, it = a, newc, it + 1


def test_fit_matches_numpy(spark, sf001):
    pts = plans._points(spark, sf001)
    rows = pts.orderBy("file", "line_no").collect()
    x = np.array([r.features for r in rows])
    init = plans._init_list(pts, 5, 42, ["file", "line_no"])
    res = ops.fit(pts, init, 500)
    c, a, it = _numpy_lloyd(x, np.array(init))
    assert res.iterations == it
    assert np.allclose(np.array(res.centroids), c, rtol=1e-9)
    assert res.sizes == [int((a == j).sum()) for j in range(5)]


def test_fit_resumes_from_saved_model(spark, sf001, tmp_path):
    pts = plans._points(spark, sf001)
    init = plans._init_list(pts, 5, 42, ["file", "line_no"])
    model = str(tmp_path / "model")
    partial = ops.fit(pts, init, max_iter=2, model_dir=model)
    assert partial.iterations == 2
    resumed = ops.fit(pts, init, max_iter=500, model_dir=model)
    fresh = ops.fit(pts, init, max_iter=500)
    assert resumed.iterations == fresh.iterations
    assert np.allclose(resumed.centroids, fresh.centroids)


def test_pca_matches_svd_and_centroid_projection(spark, sf001):
    pts = plans._points(spark, sf001)
    x = np.array([r.features for r in pts.orderBy("file", "line_no").collect()])
    basis = ops.pca_basis(pts)
    xc = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(xc, full_matrices=False)
    for comp, v in zip(basis.components, vt[:3]):
        assert np.allclose(np.abs(comp), np.abs(v), atol=1e-9)
        assert comp[int(np.argmax(np.abs(comp)))] > 0
    proj = plans.pca_project_points(spark, sf001)
    cents = {r.cluster: (r.pc1, r.pc2, r.pc3) for r in plans.pca_project_centroids(spark, sf001).collect()}
    means = proj.groupBy("cluster").agg(*[F.mean(f"pc{i}").alias(f"pc{i}") for i in (1, 2, 3)]).collect()
    for r in means:
        assert np.allclose((r.pc1, r.pc2, r.pc3), cents[r.cluster], rtol=1e-6, atol=1e-6)


def test_pca_centres_before_projecting(spark):
    pts = _pts(spark, [(10, 0), (12, 0), (14, 0)])
    basis = ops.pca_basis(pts, n_components=1)
    got = [r.pc for r in pts.orderBy("line_no").select(ops.project(F.col("features"), basis)[0].alias("pc")).collect()]
    assert np.allclose(got, [-2, 0, 2])


def test_feature_rejects(spark, lines_df):
    # Made-up measurement lines for the test.
    rows = [
        ("m.csv", 1, "length_mm,width_mm,height_mm,mass_g,roundness,hue_deg,site"),
        ("m.csv", 2, "1.5, 2 ,3,4,5,6,site-A"),
        ("m.csv", 3, "1,2,3,n/a,5,6,site-A"),
        ("m.csv", 4, '1,2,3,"4,5",5,6,site-A'),
        ("m.csv", 5, "1,2,3,4,5,6,\r"),
        ("m.csv", 6, "1,2,3,NaN,5,6,site-A"),
    ]
    lines = lines_df(rows)
    got = {r.line_no: (r.features, r.label) for r in ops.points(lines).collect()}
    assert got == {2: ([1.5, 2.0, 3.0, 4.0, 5.0, 6.0], "site-A"), 5: ([1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "")}
    assert ops.header_names(lines) == ["length_mm", "width_mm", "height_mm", "mass_g", "roundness", "hue_deg"]
    reasons = {r.line_no: r.reason for r in ops.point_rejects(lines).collect()}
    assert reasons == {3: "number", 4: "fields", 6: "number"}


NO_POINTS = [
    plans.kmeans_init, plans.kmeans_distances, plans.kmeans_assign, plans.kmeans_update, plans.kmeans_fit, plans.kmeans_cost_by_k,
    plans.kmeans_cluster_profile, plans.pca_project_points, plans.pca_project_centroids, plans.kmeans_projection_job,
]


@pytest.mark.parametrize("query", NO_POINTS, ids=[q.__name__ for q in NO_POINTS])
def test_no_clusters_without_points(spark, lines_df, sf0001, tmp_path, query):
    header = [("a.csv", 1, "length_mm,width_mm,height_mm,mass_g,roundness,hue_deg,site")]
    lines_df(header).write.parquet(str(tmp_path / "measurement_csv.parquet"))
    empty = query(spark, str(tmp_path))
    assert empty.collect() == []
    if query in (plans.kmeans_distances, plans.pca_project_points):
        assert empty.dtypes == query(spark, sf0001).dtypes
