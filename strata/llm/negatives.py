"""Hard-negative mining: rows of other labels that score close to, but below, an anchor's positives.

1. All rows are ordered along a Hilbert curve within their label and written as
   Parquet rows of ``BLOCK`` vectors each.  A block's zone map holds the smallest and
   largest value of every dimension and its range of labels.
2. An anchor searches windows of scores.  Its first window holds the positives: rows
   of its label, from the score of the k-th best one in its own block upwards.
   Each positive then opens a window for its negatives.
3. Interval arithmetic on a zone map bounds the scores that a block can hold.  Only
   blocks that may reach into a window of a slab of anchors are read for it, and in a
   block only the anchors whose own windows it may reach are scored.
4. While blocks are searched, windows close from below to the k-th best score found.

Slabs of anchors and bins of blocks have a bounded size, so no task holds more
than one of each, and every block that may matter is searched: results are exact.

Scores are inner products of whole numbers and exact while they stay below 2**53.
Defined cases: rows with a null id, label or vector take no part.  Shorter vectors are
filled up with zeros.  Of rows sharing an id, the smallest by label and vector counts.
Ties go to the smaller id.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm import hilbert
from strata.llm.tables import read
from strata.llm.vectors import matrix, on_grid, usable
from strata.sources.tables import keep

BLOCK = 1024
#: Blocks searched, and zone maps tested, by one task for one slab of anchors.
BLOCKS_PER_BIN, ZONES_PER_BIN = 32, 4096
#: Anchors in a slab, and those scored against a block at once.
SLAB, TILE = 16384, 2048
CURVE_BITS = 4
LOWEST, HIGHEST = -(1 << 62), 1 << 62

ANCHOR = "anchor_id bigint, label bigint, block bigint, vector binary, lows array<bigint>, highs array<bigint>"


PACKED = pa.schema([
    ("part", pa.int32()), ("n", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("label_low", pa.int64()), ("label_high", pa.int64()),
    ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("anchors", pa.list_(pa.bool_())), ("vectors", pa.binary()),
])
FOUND = pa.schema([(c, pa.int64()) for c in ("anchor_id", "slot", "id", "score")])


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _unpack(column: pa.ChunkedArray, kind: type, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, dims)


def write_blocks(rows: DataFrame, anchors: Column, dims: int, peak: int, kind: type) -> DataFrame:
    """Rows (id, label, vector) in curve order, BLOCK to a row, with their zone maps."""
    width = 2 * peak // (1 << CURVE_BITS) + 1
    schema = "id bigint, label bigint, vector binary, anchor boolean, place binary"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(2), dims)
            where = hilbert.positions((v + peak) // width, CURVE_BITS)
            columns = [batch.column(0), batch.column(1), _binary(v.astype(kind)), batch.column(3), _binary(where)]
            yield pa.record_batch(columns, ["id", "label", "vector", "anchor", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, table in enumerate(_chunks(batches, BLOCK)):
            v, label = _unpack(table["vector"], kind, dims), table["label"].to_numpy()
            row = {
                "part": table["part"][0].as_py(), "n": n, "low": v.min(0).tobytes(), "high": v.max(0).tobytes(),
                "label_low": int(label.min()), "label_high": int(label.max()), "ids": table["id"].to_pylist(),
                "labels": label.tolist(), "anchors": table["anchor"].to_pylist(), "vectors": v.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], PACKED)

    placed = rows.select("id", "label", "vector", anchors.alias("anchor")).mapInArrow(place, schema)
    ordered = placed.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id").withColumn("part", F.spark_partition_id())
    packed = "part int, n int, low binary, high binary, label_low bigint, label_high bigint, ids array<bigint>, labels array<bigint>, anchors array<boolean>, vectors binary"
    blocks = keep(ordered.mapInArrow(pack, packed), "vector-blocks")
    # Blocks are numbered through in curve order: the number of blocks in earlier parts, then the number within the part.
    parts = blocks.groupBy("part").agg(F.count(F.lit(1)).alias("blocks"))
    before = parts.select("part", (F.sum("blocks").over(Window.orderBy("part")) - F.col("blocks")).alias("before"))
    return blocks.join(F.broadcast(before), "part").withColumn("block", F.col("before") + F.col("n")).drop("part", "n", "before")


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``size`` rows, the last one smaller."""
    held, n = [], 0
    for batch in batches:
        while n + len(batch) >= size:
            yield pa.Table.from_batches([*held, batch.slice(0, size - n)])
            batch, held, n = batch.slice(size - n), [], 0
        held, n = held + [batch], n + len(batch)
    if n:
        yield pa.Table.from_batches(held)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that a vector between low and high can have with each anchor."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low + down @ high, up @ high + down @ low


def _reached(vectors: np.ndarray, label: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool, low, high, label_low: int, label_high: int) -> np.ndarray:
    """Mask of the anchors with a window that the block may hold scores of."""
    least, most = score_bounds(vectors, low, high)
    fits = ((lows <= most[:, None]) & (highs >= least[:, None]) & (lows <= highs)).any(1)
    return fits & ((label >= label_low) & (label <= label_high) if same else (label != label_low) | (label_low != label_high))


def _best(slot: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k best entries of each slot, best first."""
    order = np.lexsort((ids, -score, slot))
    s = slot[order]
    first = np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1]))) if len(s) else np.zeros(0, int)
    rank = np.arange(len(s)) - np.repeat(first, np.diff(np.append(first, len(s))))
    return order[rank < k]


def _windows(anchors: pa.Table, kind: type, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, labels and window bounds of anchors; missing windows are empty ones."""
    n = max(1, max(len(x) for x in anchors["lows"].to_pylist()))
    lows, highs = (np.full((len(anchors), n), fill, np.int64) for fill in (HIGHEST, LOWEST))
    for i, (a, b) in enumerate(zip(anchors["lows"].to_pylist(), anchors["highs"].to_pylist())):
        lows[i, : len(a)], highs[i, : len(b)] = a, b
    return _unpack(anchors["vector"], kind, dims), anchors["label"].to_numpy(), lows, highs


def own_windows(blocks: DataFrame, k: int, dims: int, kind: type) -> DataFrame:
    """Anchors with their first window: from the k-th best score of their label in their own block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, ids, label = np.flatnonzero(row["anchors"]), np.array(row["ids"]), np.array(row["labels"])
                if not len(at):
                    continue
                v = np.frombuffer(row["vectors"], kind).reshape(-1, dims)
                scores = np.where((label[at][:, None] == label) & (ids[at][:, None] != ids), v[at] @ v.T, LOWEST)
                low = np.partition(scores, len(ids) - k, 1)[:, len(ids) - k].astype(np.int64) if len(ids) >= k else np.full(len(at), LOWEST)
                yield pa.record_batch([
                    pa.array(ids[at]), pa.array(label[at]), pa.array(np.full(len(at), row["block"])), _binary(v[at]),
                    pa.array([[x] for x in low.tolist()], pa.list_(pa.int64())), pa.array([[HIGHEST]] * len(at), pa.list_(pa.int64())),
                ], ["anchor_id", "label", "block", "vector", "lows", "highs"])

    return blocks.select("ids", "labels", "anchors", "vectors", "block").mapInArrow(run, ANCHOR)


def _meet(anchors: DataFrame, rows: DataFrame, cells: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """run(slab of anchors, bin of rows) for every cell, cells holding each slab and bin that meet in rows."""
    cells = cells.select(F.col("slab").alias("slab"), F.col("bin").alias("bin")).distinct()
    return anchors.join(cells, "slab").groupBy("slab", "bin").cogroup(rows.groupBy("slab", "bin")).applyInArrow(run, schema)


def _score(anchors: pa.Table, read: pa.Table, k: int, same: bool, dims: int, kind: type) -> pa.Table:
    """The k best rows of some blocks in each window of some anchors."""
    vectors, label, lows, highs = _windows(anchors, kind, dims)
    anchor_id, n = anchors["anchor_id"].to_numpy(), lows.shape[1]
    slot, score, ids = (np.zeros(0, np.int64) for _ in range(3))
    for i in range(len(read)):
        block = {c: read[c][i] for c in ("low", "high", "vectors", "ids", "labels", "label_low", "label_high")}
        low, high, v = (np.frombuffer(block[c].as_buffer(), kind) for c in ("low", "high", "vectors"))
        at = np.flatnonzero(_reached(vectors, label, lows, highs, same, low, high, block["label_low"].as_py(), block["label_high"].as_py()))
        if not len(at):
            continue
        new_ids, labels = (block[c].values.to_numpy() for c in ("ids", "labels"))
        scores = vectors[at] @ v.reshape(-1, dims).T
        right = ((label[at][:, None] == labels) == same) & (anchor_id[at][:, None] != new_ids)
        for w in range(n):
            a, b = np.nonzero(right & (scores >= lows[at, w, None].astype(kind)) & (scores <= highs[at, w, None].astype(kind)))
            slot, score, ids = np.append(slot, at[a] * n + w), np.append(score, scores[a, b].astype(np.int64)), np.append(ids, new_ids[b])
        top = _best(slot, score, ids, k)
        slot, score, ids = slot[top], score[top], ids[top]
        last = np.full(lows.size, HIGHEST)
        np.minimum.at(last, slot, score)
        full = np.bincount(slot, minlength=lows.size) == k
        lows = np.where(full, last, lows.ravel()).reshape(lows.shape)
    return pa.table([anchor_id[slot // n], slot % n, ids, score], schema=FOUND)


def search(anchors: DataFrame, blocks: DataFrame, slabs: int, k: int, same: bool, dims: int, kind: type) -> DataFrame:
    """(anchor_id, slot, rank, id, score): the k best rows in each window of each anchor,
    of the anchor's own label or of others."""

    def choose(few: pa.Table, zones: pa.Table) -> pa.Table:
        found = []
        if len(few):
            windows = _windows(few, kind, dims)
            for z in zones.select(["block", "low", "high", "label_low", "label_high"]).to_pylist():
                low, high = (np.frombuffer(z[c], kind) for c in ("low", "high"))
                if _reached(*windows, same, low, high, z["label_low"], z["label_high"]).any():
                    found.append(z["block"])
        return pa.table({"slab": pa.array([zones["slab"][0].as_py()] * len(found), pa.int64()), "block": pa.array(found, pa.int64())})

    def score(few: pa.Table, read: pa.Table) -> pa.Table:
        parts = [_score(few.slice(start, TILE), read, k, same, dims, kind) for start in range(0, len(few), TILE)]
        return pa.concat_tables(parts or [FOUND.empty_table()])

    edges = anchors.approxQuantile("block", [i / slabs for i in range(1, slabs + 1)], 0.1 / slabs)
    above = sum([(F.col("block") > F.lit(int(e))).cast("bigint") for e in edges], F.lit(0).cast("bigint"))
    slab = F.least(above, F.lit(slabs - 1).cast("bigint"))
    dealt = anchors.withColumn("slab", slab)
    zones = blocks.select("block", "low", "high", "label_low", "label_high", F.floor(F.col("block") / ZONES_PER_BIN).alias("bin"))
    zones = zones.withColumn("slab", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slabs - 1).cast("bigint"))))
    reads = keep(_meet(dealt, zones, zones, choose, "slab bigint, block bigint"), "block-reads")
    reads = reads.withColumn("bin", F.floor(F.col("block") / BLOCKS_PER_BIN))
    found = _meet(dealt, blocks.drop("anchors").join(reads, "block"), reads, score, "anchor_id bigint, slot bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other
    labels whose score is ``low`` to ``high`` per cent of the positive's.

    rows: (id bigint, label, vector array<bigint>); anchors: condition on these columns."""
    usable_rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = usable_rows.groupBy("id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("row")).select("id", "row.*")
    rows = keep(rows, "vectors")
    size = F.aggregate("vector", F.lit(0).cast("bigint"), lambda m, x: F.greatest(m, F.abs(x)))
    n, dims, peak = rows.where(anchors).count(), *rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(size), F.lit(0))).first()
    kind = np.float32 if dims * peak * peak < 1 << 24 else np.float64
    slabs = max(1, -(-n // SLAB))
    blocks = keep(write_blocks(rows, anchors, dims, peak, kind), "vector-blocks")
    first = keep(own_windows(blocks, positives, dims, kind), "anchors")
    best = keep(search(first, blocks, slabs, positives, True, dims, kind), "positives")
    # Whole scores s with low * p <= 100 * s <= high * p.
    least = F.expr(f"(score * {low} + pmod(-score * {low}, 100)) div 100")
    most = F.expr(f"(score * {high} - pmod(score * {high}, 100)) div 100")
    ranked = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score", least.alias("low"), most.alias("high")))).alias("positives"))
    second = keep(first.drop("lows", "highs").join(ranked, "anchor_id").withColumns({"lows": F.col("positives.low"), "highs": F.col("positives.high")}), "anchors")
    found = search(second.drop("positives"), blocks, slabs, negatives, False, dims, kind)
    of = second.select("anchor_id", F.posexplode("positives").alias("slot", "positive"))
    return found.join(of, ["anchor_id", "slot"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )


def hard_negatives_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; one row in seven takes part under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = read(spark, data_dir, "embeddings").where(usable("embedding"))
    rows = table.select(F.col("vec_id").cast("bigint").alias("id"), label.alias("label"), on_grid("embedding", 256).alias("vector"))
    return hard_negatives(rows, F.col("id") % 50 == 0)
