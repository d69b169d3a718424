"""Values of jobs that no reference SQL covers, against plain Python."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from strata.operators import catalog as catalog_ops
from strata.operators import cluster
from strata.plans import  logtables
from strata.plans import cluster as cluster_plans


def test_distances_to_all_centroids(spark):
    points, centroids = [(1, [0.0, 3.0]), (2, [4.0, -1.0])], [[0.0, 0.0], [4.0, 3.0]]
    got = cluster.distances(spark.createDataFrame(points, "id int, features array<double>"), centroids, ["id"]).collect()
    assert {(r.id, r.cluster): r.dist2 for r in got} == {(1, 0): 9.0, (1, 1): 16.0, (2, 0): 17.0, (2, 1): 16.0}


def sessions_of(events, gap=1800):
    out, by_client = set(), defaultdict(list)
    for client, ts in events:
        by_client[client].append(ts)
    for client, times in by_client.items():
        run = []
        for ts in sorted(times):
            if run and ts - run[-1] > timedelta(seconds=gap):
                out.add((client, run[0], run[-1], len(run)))
                run = []
            run.append(ts)
        out.add((client, run[0], run[-1], len(run)))
    return out


def test_index_holds_every_record_in_order(spark, sf0001):
    want = defaultdict(list)
    for r in logtables.log_to_table_load(spark, sf0001).where(F.col("download_id").isNotNull()).collect():
        want[r.download_id].append((r.file, r.line_no, r.ts, r.rest))
    got = {r.key: [(p.file, p.line_no, p.ts, p.rest) for p in r.postings] for r in logtables.inverted_index(spark, sf0001).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}
    key = max(want, key=lambda k: len(want[k]))
    assert sorted((r.file, r.line_no) for r in logtables.index_lookup(spark, sf0001, "download_id", key).collect()) == sorted(v[:2] for v in want[key])


def test_null_repositories_match_on_request(spark):
    catalog_rows = spark.createDataFrame([("a/b", "c", 1), (None, "c", 2), ("", "c", 3)], "repo string, file string, line_no bigint")
    catalog_rows = catalog_rows.selectExpr("*", "line_no AS id", "'n' AS name", "'py' AS language", "'0' AS deleted")
    mentions = spark.createDataFrame([("a/b", "l", 1), (None, "l", 2), (None, "l", 3)], "repo string, file string, line_no bigint")
    mentions = mentions.selectExpr("*", "'d' AS download_id", "timestamp'2030-04-01' AS ts", "'' AS rest")
    for null_safe, want in ((False, {("a/b", 1, 1)}), (True, {("a/b", 1, 1), (None, 2, 2), (None, 2, 3)})):
        got = catalog_ops.catalog_log_join(catalog_rows, mentions, null_safe).collect()
        assert {(r.repo, r.cat_line_no, r.log_line_no) for r in got} == want and len(got) == len(want)


def test_centroids_on_their_own_axes(spark, sf0001):
    """Their own components have a mean of 0 and don't correlate."""
    rows = cluster_plans.pca_project_centroids(spark, sf0001, own_axes=True).collect()
    axes = [[r[f"pc{i}"] for r in rows] for i in (1, 2, 3)]
    spread = math.hypot(*axes[0]) ** 2
    assert all(abs(sum(axis)) < 1e-6 * spread for axis in axes)
    assert all(abs(sum(p * q for p, q in zip(axes[a], axes[b]))) < 1e-6 * spread for a, b in ((0, 1), (0, 2), (1, 2)))
