"""Connected components against a plain union of sets."""

import random

import numpy as np
import pytest

from strata.operators import graph


def plain_components(edges):
    group = {}
    for a, b in edges:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in group.items()}


def random_edges(seed):
    """Chains, a star, single nodes, repeated and reversed edges."""
    rng = random.Random(seed)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)] + [(7, 7)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    edges += [(b, a) for a, b in edges[::5]]
    rng.shuffle(edges)
    return edges


@pytest.mark.parametrize("chunk", [5, 1 << 20])
def test_components_match_plain_union(spark, monkeypatch, chunk):
    monkeypatch.setattr(graph, "CHUNK_EDGES", chunk)
    edges = random_edges(chunk)
    table = spark.createDataFrame([*edges, (None, 3), (4, None)], "a long, b long").repartition(6)
    assert {r.node: r.component for r in graph.connected_components(table).collect()} == plain_components(edges)


def test_components_of_named_nodes(spark):
    edges = [("b", "é"), ("é", "z"), ("c", "d")]
    found = graph.connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert {r.node: r.component for r in found.collect()} == {"b": "b", "é": "b", "z": "b", "c": "c", "d": "c"}
    assert graph.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_least_reachable_nodes():
    edges = [(a % 200, b % 200) for a, b in random_edges(3)]
    a, b = np.array(edges).T
    found, plain = graph._least_reachable(a, b, 200), plain_components(edges)
    assert [plain.get(i, i) for i in range(200)] == found.tolist()
