"""Sentence search, label prediction and page ranks."""

import numpy as np
import pytest

from strata.operators import labels, search
from strata.plans import cluster, text
from strata.plans.text_sql import SENTENCE_SEARCH

from oracle_util import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_matches_reference(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(text.sentence_search(spark, path), path, SENTENCE_SEARCH, rel=1e-6)


def test_search_reads_only_its_words(spark, tmp_path):
    rows = [("f", 1, "Red fox, red!"), ("f", 2, "a fox"), ("f", 3, "..."), ("f", 4, "a fox")]
    search.write_word_index(spark.createDataFrame(rows, "file string, line_no bigint, sentence string"), str(tmp_path / "i"))
    got = [(r["rank"], r.line_no) for r in search.search(spark, str(tmp_path / "i"), "RED fox fox").collect()]
    assert sorted(got) == [(1, 1), (2, 2), (3, 4)]
    assert search.search(spark, str(tmp_path / "i"), "fox", k=1).count() == 1
    assert search.search(spark, str(tmp_path / "i"), "?!").collect() == [] == search.search(spark, str(tmp_path / "i"), "owl").collect()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sites_are_predicted(spark, data_root, folder):
    rows = cluster.site_prediction(spark, f"{data_root}/{folder}").collect()
    known = [r for r in rows if r.site is not None]
    assert all(r.predicted for r in rows) and sum(r.site == r.predicted for r in known) >= 0.95 * len(known)


def test_a_point_does_not_teach_itself(spark):
    x = [(i, [float(i % 7), float(i)], "a" if i < 10 else "b") for i in range(20)]

    def predicted(rows):
        df = spark.createDataFrame(rows, "id int, features array<double>, site string")
        return {r.id: r.predicted for r in labels.predict(df, labels.learn(df, dims=2)).collect()}

    before = predicted(x)
    for changed in ("b", None, "c"):
        assert predicted([(3, x[3][1], changed), *x[:3], *x[4:]])[3] == before[3] == "a"
    assert predicted([(1, [0.0, 0.0], "a"), (2, [1.0, 1.0], None)]) == {1: None, 2: "a"}
    assert predicted([(1, [0.0, 0.0], None)]) == {1: None}


def exact_ranks(links, damping=0.85):
    nodes = sorted({n for link in links for n in link})
    at = {n: i for i, n in enumerate(nodes)}
    flow = np.zeros((len(nodes), len(nodes)))
    for i, j in links:
        flow[at[j], at[i]] = 1
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * flow, np.full(len(nodes), (1 - damping) / len(nodes)))))
