"""Near-duplicate detection: MinHash bands, sequential Bayesian verification, exact check.

A text's set holds its runs of ``size`` consecutive words.  Two texts are linked
when the intersection of their sets has at least ``percent`` per cent of the size
of their union; what hangs together through links is one component.

1. A pass over the texts sketches each set by a signature of 128 minima.  Texts
   with the same set go on as one.
2. Signatures are cut into 32 bands of 4 minima; texts that agree on a band share
   a bucket.  A pair at the least similarity misses all buckets with a chance of
   5 in 10**8.
3. In every bucket each text is compared with one pivot of the bucket's largest
   component, and its best candidate is confirmed.  This is repeated with other
   pivots while it pays, so a large group of near copies costs a few comparisons
   a text, not all pairs.  What then still belongs to different components of a
   bucket is compared in full, so no link between components is lost.
4. A comparison reads the signatures in batches and gives up as soon as the
   posterior chance that the similarity reaches the threshold, given the matches
   so far, is below ``MISS``.  Survivors are confirmed on their full sets.

Defined cases: null texts and texts without words have an empty set and are
linked with nothing, not even with each other.  A text of fewer words than a run
has the whole sequence as its one run.  The component is the smallest key
reachable.  Repeated rows are copies of each other, reported once each.  Other columns
are ignored by ``components`` and kept by ``drop_near_copies``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.tables import read
from strata.operators.graph import connected_components
from strata.sources.tables import keep

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 32
MISS = 1e-6
WORDS, PERCENT = 5, 80
#: Pivots are tried again until a turn links at most this share of the texts it tried.
STOP_SHARE = 0.05
#: Shingle bytes in a block of texts that are compared at once.
BLOCK_BYTES = 8 << 20


def shingle_sets(block: arrays.Block, size: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``size`` words."""
    w = arrays.words(block, arrays.NOT_SPACE, lower=True)
    grams, at = arrays.gram_hashes(w, size)
    ends = np.searchsorted(at, w.first)
    for row, n in enumerate(w.counts().tolist()):
        if n >= size:
            yield np.unique(grams[ends[row] : ends[row + 1]])
        elif n:
            first = w.first[row]
            yield arrays.range_hashes(w.hash[first : first + n], np.array([0]), np.array([n]))
        else:
            yield np.zeros(0, np.uint64)


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 31, (2, HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each of HASHES hash functions over a set."""
    factor, start = _multipliers()
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, np.uint32(0xFFFFFFFF))
    for i in range(0, len(shingles), 2048):
        h = (low[i : i + 2048] ^ start) * factor
        h ^= h >> np.uint32(15)
        h = (h + high[i : i + 2048]) * factor
        np.minimum(out, (h ^ (h >> np.uint32(16))).min(1), out=out)
    return out


@lru_cache(maxsize=8)
def least_matches(percent: int, miss: float = MISS) -> tuple[int, ...]:
    """Matches needed after each batch: with fewer, the chance that the similarity
    reaches the threshold is below ``miss`` (uniform prior)."""
    t, out = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = 0.0, 0
        while (below := below + math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)) < miss:
            m += 1
        out.append(m)
    return tuple(out)


def _signatures(column: pa.Array) -> np.ndarray:
    data, at = arrays.string_buffer(column)
    return data[at[0] : at[-1]].view(np.uint32).reshape(-1, HASHES) if len(column) else np.zeros((0, HASHES), np.uint32)


def _survivors(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Mask of the pairs (a[i], b[i]) that no batch of their signatures rules out."""
    stays, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, needed in enumerate(least_matches(percent)):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches[stays] += (a[stays, part] == b[stays, part]).sum(1)
        stays = stays[matches[stays] >= needed]
    return np.where(np.isin(np.arange(len(a)), stays), matches, -1)


def _kind(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def sketch(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(_key, n_shingles, s1, s2, signature): s1 and s2 identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in arrays.blocks(batch.column(1)):
                for s in shingle_sets(block, size):
                    other = arrays.mix(s + np.uint64(1))
                    rows.append((len(s), int(s.sum().view(np.int64)), int(other.sum().view(np.int64)), signature(s).tobytes() if len(s) else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.record_batch([batch.column(0), *columns], ["_key", "n_shingles", "s1", "s2", "signature"])

    schema = f"_key {_kind(docs, key)}, n_shingles bigint, s1 bigint, s2 bigint, signature binary"
    return docs.select(key, text).mapInArrow(run, schema)


def _buckets(reps: DataFrame) -> DataFrame:
    """(bucket, band, id) for each band of each signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                values = _signatures(part.column(1)).astype(np.uint64).ravel()
                ends = np.arange(ROWS, len(values) + 1, ROWS)
                band = np.tile(np.arange(BANDS, dtype=np.int32), len(part))
                bucket = arrays.mix(arrays.range_hashes(values, ends - ROWS, ends) + band.astype(np.uint64))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(part)), BANDS)))
                yield pa.record_batch([pa.array(bucket.view(np.int64)), pa.array(band), ids], ["bucket", "band", "id"])

    return reps.select("id", "signature").mapInArrow(run, f"bucket bigint, band int, id {_kind(reps, 'id')}")


def _compare_pairs(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """(a, b, matches) of the pairs (a, b) whose signatures survive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = _survivors(_signatures(batch.column(2)), _signatures(batch.column(3)), percent)
            out = pa.record_batch([batch.column(0), batch.column(1), pa.array(matches)], ["a", "b", "matches"])
            yield out.filter(pa.array(matches >= 0))


    def of(end: str) -> DataFrame:
        return reps.select(F.col("id").alias(end), F.col("signature").alias(f"signature_{end}"))

    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "signature_a", "signature_b")
    return both.mapInArrow(run, f"a {_kind(reps, 'id')}, b {_kind(reps, 'id')}, matches bigint")


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree on the first ``keys`` columns, also across batches."""
    now, parts = None, []
    for batch in batches:
        codes = [batch.column(i).dictionary_encode().indices.to_numpy() for i in range(keys)]
        change = np.any([np.diff(c) != 0 for c in codes], axis=0) if len(batch) else np.zeros(0, bool)
        edges = np.flatnonzero(np.concatenate(([True], change, [True]))) if len(batch) else []
        for start, end in zip(edges[:-1], edges[1:]):
            own = tuple(batch.column(i)[int(start)].as_py() for i in range(keys))
            if own != now and parts:
                yield pa.Table.from_batches(parts)
                parts = []
            now = own
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.Table.from_batches(parts)


def _shared(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set with each other one."""
    values, at, n = np.unique(np.concatenate(sets + others), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets) + len(others)), [len(s) for s in sets + others])
    common = n > 1
    column, row = (np.cumsum(common) - 1)[at[common[at]]], row[common[at]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out = np.zeros((len(sets), len(others)), np.float32)
    step = max(64, (4 << 20) // (len(sets) + len(others)))
    for start in range(0, int(common.sum()), step):
        a, b = np.searchsorted(column, (start, start + step))
        held = np.zeros((len(sets) + len(others), step), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        out += held[: len(sets)] @ held[len(sets) :].T
    return out


def _links_across(texts: DataFrame, percent: int) -> DataFrame:
    """Links between texts of different components that meet in a pair of blocks.

    texts: (group, low, high, block, component, id, shingles), dealt and sorted
    by the first three.  Only links that join components not yet joined in the
    same pair of blocks are returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 3):
            low, high = table["low"][0].as_py(), table["high"][0].as_py()
            block, ids = table["block"].to_numpy(), table["id"].combine_chunks()
            root = table["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
            size = np.array([len(x) for x in sets])
            left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
            found = []
            for start in range(0, len(left), 1024):
                part = left[start : start + 1024]
                shared = _shared([sets[i] for i in part], [sets[i] for i in right])
                near = 100 * shared.astype(np.int64) >= percent * (size[part][:, None] + size[right] - shared.astype(np.int64))
                for i, j in np.argwhere(near & (root[part][:, None] != root[right])).tolist():
                    a, b = part[i], right[j]
                    if root[a] != root[b]:
                        root[root == root[b]] = root[a]
                        found.append((a, b))
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch([ids.take(pa.array(ends[:, 0])), ids.take(pa.array(ends[:, 1]))], ["a", "b"])

    kind = _kind(texts, "id")
    return texts.select("group", "low", "high", "block", "component", "id", "shingles").mapInArrow(run, f"a {kind}, b {kind}")


def _shingles(docs: DataFrame, wanted: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(id, shingles) of the wanted ids."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for block in arrays.blocks(batch.column(1)) for s in shingle_sets(block, size)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    rows = docs.select(key, text).join(wanted.select(F.col("id").alias(key)), key, "left_semi")
    return keep(rows.mapInArrow(make, f"id {_kind(docs, key)}, shingles binary").dropDuplicates(["id"]), "shingles")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                ok.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(ok, pa.bool_()))

    def of(end: str) -> DataFrame:
        return sets.select(F.col("id").alias(end), F.col("shingles").alias(f"shingles_{end}"))

    both = pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").select("a", "b", "shingles_a", "shingles_b")
    return both.mapInArrow(check, f"a {_kind(pairs, 'a')}, b {_kind(pairs, 'b')}")


def links(reps: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all of reps' components (not every link within one)."""
    buckets = keep(_buckets(reps), "buckets")
    crowded = buckets.groupBy("bucket", "band").count().where("count > 1").drop("count")
    buckets = keep(buckets.join(crowded, ["bucket", "band"]), "buckets")
    sets = _shingles(docs, keep(buckets.select("id").distinct(), "compared"), key, text, size)
    labelled, joined, turn = buckets.withColumn("component", F.col("id")), None, 0
    while True:
        by_component = labelled.groupBy("bucket", "band", "component").agg(
            F.count(F.lit(1)).alias("n"), F.min_by("id", F.xxhash64("id", "band", F.lit(turn))).alias("pivot")
        )
        largest = by_component.groupBy("bucket", "band").agg(
            F.count(F.lit(1)).alias("components"), F.max_by(F.struct("component", "pivot"), F.struct("n", "component")).alias("largest")
        ).where("components > 1").select("bucket", "band", F.col("largest.component").alias("largest"), "largest.pivot")
        mixed = keep(labelled.join(largest, ["bucket", "band"]).select("id", "component", "largest", "pivot").distinct(), "mixed")
        likely = _compare_pairs(mixed.where("component <> largest").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct(), reps, percent)
        tried = keep(likely.groupBy("b").agg(F.max_by("a", F.struct("matches", "a")).alias("a")).select("a", "b"), "pairs")
        new = keep(_confirm(tried, sets, percent), "links")
        found = new if joined is None else joined.unionAll(new)
        turn += 1
        if new.count() <= STOP_SHARE * tried.count():
            return found.unionAll(_rest(mixed, sets, percent))
        # Earlier links count as stars: each text and its component's first.
        component = keep(connected_components(found), "components")
        joined = component.select(F.col("node").alias("a"), F.col("component").alias("b"))
        labelled = buckets.join(component, F.col("id") == F.col("node"), "left").select("bucket", "band", "id", F.coalesce("component", "id").alias("component"))


def _rest(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components that still meet in a bucket.

    Texts that hang together through such buckets form a group.  A group is cut
    into blocks of bounded size, and each pair of blocks is one piece of work;
    texts of the group's largest component are not compared with each other."""
    group = connected_components(mixed.select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    texts = mixed.select("id", "component").distinct().join(group.select(F.col("node").alias("id"), F.col("component").alias("group")), "id")
    texts = keep(texts.join(sets.select("id", F.octet_length("shingles").alias("bytes")), "id"), "groups")
    sizes = texts.groupBy("group", "component").agg(F.sum("bytes").alias("bytes"))
    largest = sizes.groupBy("group").agg(F.max_by("component", F.struct("bytes", "component")).alias("largest"), F.sum("bytes").alias("all"), F.max("bytes").alias("most"))
    largest = largest.select("group", "largest", F.ceil((F.col("all") - F.col("most")) / BLOCK_BYTES).alias("others"), F.ceil(F.col("most") / BLOCK_BYTES).alias("own"))
    inside = F.col("component") == F.col("largest")
    dealt = texts.join(largest, "group").withColumn(
        "block", F.when(inside, F.col("others") + F.pmod(F.xxhash64("id"), "own")).otherwise(F.pmod(F.xxhash64("id"), "others"))
    ).withColumn("meets", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("own")) - 1)))
    dealt = dealt.select("group", F.least("block", "meets").alias("low"), F.greatest("block", "meets").alias("high"), "block", "component", "id")
    dealt = dealt.join(sets, "id").repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return keep(_links_across(dealt, percent), "links")


def components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: key, n_shingles, component_id, kept (whether it is the component's first)."""
    sketches = keep(sketch(docs, key, text, size), "sketches")
    same = ["s1", "s2", "n_shingles"]
    groups = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("_key").alias("id"))
    member = keep(sketches.drop("signature").join(groups, same, "left").select("_key", "n_shingles", F.coalesce("id", "_key").alias("id")), "members")
    reps = keep(sketches.where("n_shingles > 0").join(groups.select("id"), F.col("_key") == F.col("id"), "left_semi")
                .select(F.col("_key").alias("id"), "signature").dropDuplicates(["id"]), "signatures")
    component = connected_components(links(reps, docs, key, text, size, percent))
    least = F.coalesce("component", "id")
    return member.join(component, F.col("id") == F.col("node"), "left").select(
        F.col("_key").alias(key), "n_shingles", least.alias("component_id"), (F.col("_key") == least).alias("kept")
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """docs with one document of each component."""
    # Written first: while this table is small, Spark leaves the texts where they are.
    gone = keep(components(docs, key, text, size, percent).where("NOT kept").select(key), "dropped")
    return docs.join(gone, key, "left_anti").select(*docs.columns)


def near_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on runs of four words."""
    return components(read(spark, data_dir, "documents"), size=4)
