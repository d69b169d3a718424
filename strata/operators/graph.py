"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import keep

#: Edges that a task joins at once.
CHUNK_EDGES = 1 << 20


def _least_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1, the least node that the edges (a[i], b[i]) connect it with."""
    root = np.arange(n)
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(further := root[root], root):
            root = further
    return root


def _stars_by_part(edges: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the same nodes: what hangs together within a part of
    the table becomes a star around its least node.  Parts are of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= CHUNK_EDGES:
                yield solve(waiting)
                waiting = []
        if waiting:
            yield solve(waiting)

    def solve(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = pa.concat_arrays([b.column(0) for b in batches] + [b.column(1) for b in batches]).dictionary_encode()
        order = pc.sort_indices(ends.dictionary)
        place = np.empty(len(order), np.int64)
        place[order.to_numpy()] = np.arange(len(order))
        at = place[ends.indices.to_numpy()]
        root = _least_reachable(at[: len(at) // 2], at[len(at) // 2 :], len(order))
        leaves, nodes = np.flatnonzero(root != np.arange(len(root))), ends.dictionary.take(order)
        return pa.record_batch([nodes.take(pa.array(leaves)), nodes.take(pa.array(root[leaves]))], ["a", "b"])

    return edges.select("a", "b").mapInArrow(run, edges.select("a", "b").schema)


def _point_to_least(edges: DataFrame, orient_down: bool) -> DataFrame:
    """One round of re-linking.  Every node u looks at its neighbours (only the
    smaller ones with orient_down, else all) and at itself, takes the least node
    m, and links those neighbours (else only the larger ones) to m."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if orient_down:
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        out = down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        out = out.unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        both = down.unionAll(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        out = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every edge (a, b) leads from a node with no other neighbour to the centre of a star."""
    centres = edges.select(F.col("a").alias("node"), F.col("b").alias("centre")).unionAll(edges.select("b", "b"))
    return centres.groupBy("node").agg(F.min("centre").alias("least"), F.max("centre").alias("most")).where("least <> most").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), where component is
    the least node that can be reached, the node itself included.

    Each task first joins what hangs together within its part of the edges.  Then
    linking larger neighbours and linking smaller neighbours to the least node
    around brings the parts together, and so on until every component is a star:
    the number of rounds grows with the logarithm of its diameter at most.  No
    round holds more edges than there were at the start, and each is written to the
    shared folder.  Self-links, repeated and reversed edges are harmless; rows
    with a null end are left out."""
    nodes = edges.where("a IS NOT NULL AND b IS NOT NULL")
    joined = nodes.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = keep(_stars_by_part(keep(joined, "edges")), "edges")
    while not _all_stars(current):
        closer = _point_to_least(_point_to_least(current, orient_down=False), orient_down=True)
        current = keep(_stars_by_part(keep(closer, "edges")), "edges")
    alone = nodes.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    linked = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return linked.unionAll(roots).unionAll(alone).groupBy("node").agg(F.min("component").alias("component"))
