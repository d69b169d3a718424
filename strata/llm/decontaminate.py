"""Benchmark decontamination with an FM-index per shard of the training texts.

Test items are cut into windows of consecutive words.  Each task indexes its
shard of the documents and searches all windows at once; hits are mapped back to
words and overlapping ones merge.  A window can only occur inside a run of words
that all appear in some test item, so only such runs enter the index; everything
else is skipped without losing an occurrence.

Words are runs of letters and digits (any non-ASCII character counts as a
letter), compared with A-Z in lower case.

Defined cases: null or empty texts have no words and no hits.  An item of fewer
words than a window is one window; an item without words never occurs.  Items
that share an id count as one, and an item without an id is searched but not
listed.  Repeated document rows each get their own row.  An empty table of items
hits nothing.  Other columns are ignored by ``find`` and kept by ``remove``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.fmindex import FmIndex
from strata.llm.tables import read
from strata.sources.tables import keep

WINDOW = 10
#: Text bytes of test items that are broadcast at once; a larger table is searched in parts.
PART_BYTES = 32 << 20


@dataclass
class Phrases:
    """Windows of the test items as word numbers (1, 2, ...), one matrix per window length."""

    vocabulary: np.ndarray  # sorted word hashes
    windows: list[np.ndarray]
    items: list[list[str | None]]  # for each window of each matrix, its item


def _phrases(ids: list[str | None], texts: list[str | None], window: int) -> Phrases:
    column = pa.array(texts, pa.string())
    sequences: list[np.ndarray] = []
    for block in arrays.blocks(column):
        w = arrays.words(block, arrays.LETTERS_DIGITS, lower=True)
        sequences += [w.hash[a:b] for a, b in zip(w.first[:-1], w.first[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *sequences]))
    by_size: dict[int, list[tuple[np.ndarray, str | None]]] = {}
    for name, seq in zip(ids, sequences):
        numbers, size = np.searchsorted(vocabulary, seq) + 1, min(window, len(seq))
        for i in range(len(seq) - size + 1 if size else 0):
            by_size.setdefault(size, []).append((numbers[i : i + size], name))
    return Phrases(vocabulary, [np.stack([x for x, _ in v]) for v in by_size.values()], [[n for _, n in v] for v in by_size.values()])


def load_phrases(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW,
                 part_bytes: int = PART_BYTES) -> list[Broadcast]:
    """The items' windows, broadcast in parts of about part_bytes of text."""
    spark = items.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(size // part_bytes) + 1
    out = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        out.append(spark.sparkContext.broadcast(_phrases([r[0] for r in rows], [r[1] for r in rows], window)))
    return out


def _hits(column: pa.Array, phrases: Phrases) -> Iterator[tuple[int, np.ndarray, arrays.Words, arrays.Block, list[set[str]]]]:
    """For each block of a column: first row, mask of hit words, words, block, items found by row."""
    shortest = min((m.shape[1] for m in phrases.windows), default=0)
    found, text, origin, n_words = [], [], [], 0
    for block in arrays.blocks(column):
        w = arrays.words(block, arrays.LETTERS_DIGITS, lower=True)
        if shortest:
            at = np.minimum(np.searchsorted(phrases.vocabulary, w.hash), len(phrases.vocabulary) - 1)
            known = phrases.vocabulary[at] == w.hash
            group = np.where(known, w.row + 1, 0)
            edge = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            for a, b in zip(edge[:-1], edge[1:]):
                if b - a >= shortest and known[a]:
                    text += [at[a:b] + 1, [0]]
                    origin += [np.arange(a, b) + n_words, [-1]]
        found.append((block, w, n_words))
        n_words += len(w.hash)
    hit, names = np.zeros(n_words + 1, bool), {}
    if text:
        index, origin = FmIndex(np.concatenate(text).astype(np.int64), len(phrases.vocabulary) + 1), np.concatenate(origin)
        for matrix, items in zip(phrases.windows, phrases.items):
            which, position = index.search(matrix)
            start = origin[position].astype(np.int64)
            hit[:n_words] |= arrays.covered(start, start + matrix.shape[1], n_words)
            for i, s in zip(which.tolist(), start.tolist()):
                names.setdefault(s, set()).add(items[i])
    starts = np.array(sorted(names), np.int64)
    for block, w, first in found:
        by_row: list[set[str]] = [set() for _ in range(block.rows)]
        for s in starts[np.searchsorted(starts, first) : np.searchsorted(starts, first + len(w.hash))].tolist():
            by_row[w.row[s - first]].update(names[s])
        yield block.first, hit[first : first + len(w.hash)], w, block, by_row


def find(docs: DataFrame, phrases: list[Broadcast], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, hit_words, items) per row: positions of hit words and ids of found items, both sorted."""

    def search(part: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, words, items = [], [], []
                for _, hit, w, _, names in _hits(batch.column(1), part.value):
                    n_words.append(w.counts())
                    for a, b, own in zip(w.first[:-1], w.first[1:], names):
                        words.append(np.flatnonzero(hit[a:b]).astype(np.int32))
                        items.append(sorted(x for x in own if x is not None))
                columns = [batch.column(0), np.concatenate([np.zeros(0, np.int64), *n_words]), pa.array(words, pa.list_(pa.int32())),
                           pa.array(items, pa.list_(pa.string()))]
                yield pa.record_batch(columns, [key, "n_words", "hit_words", "items"])

        return run

    several = len(phrases) > 1
    if several:  # rows are told apart by number, since keys can repeat or be null
        name, key = key, "_row"
        docs = keep(docs.select(F.monotonically_increasing_id().alias(key), F.col(name).alias("_key"), F.col(text).alias("_text")), "numbered")
        text = "_text"
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words bigint, hit_words array<int>, items array<string>"
    found = [docs.select(key, text).mapInArrow(search(p), schema) for p in phrases]
    if not several:
        return found[0]
    merged = found[0]
    for other in found[1:]:
        merged = merged.unionAll(other)

    def union(column: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))))

    merged = merged.groupBy(key).agg(F.max("n_words").alias("n_words"), union("hit_words").alias("hit_words"), union("items").alias("items"))
    return docs.select(key, "_key").join(merged, key).select(F.col("_key").alias(name), "n_words", "hit_words", "items")


def _marked(column: pa.Array, words: pa.Array) -> Iterator[tuple[int, np.ndarray, arrays.Words, arrays.Block]]:
    """As _hits without the items, from the positions of hit words by row."""
    for block in arrays.blocks(column):
        w = arrays.words(block, arrays.LETTERS_DIGITS, lower=True)
        hit = np.zeros(len(w.hash), bool)
        for row, own in enumerate(words.slice(block.first, block.rows).to_pylist()):
            if own:
                hit[w.first[row] + np.array(own)] = True
        yield block.first, hit, w, block


def remove(docs: DataFrame, phrases: list[Broadcast], text: str = "text") -> DataFrame:
    """docs with every hit word, and the characters between neighbouring hit words, cut out of the text.
    With several parts of phrases, all are searched in the whole texts before anything is cut."""
    place, schema, several = docs.columns.index(text), docs.schema, len(phrases) > 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            texts: dict[int, str] = {}
            for first, hit, w, block, *_ in _marked(column, batch.column(len(schema))) if several else _hits(column, phrases[0].value):
                for row in np.unique(w.row[hit]).tolist():
                    a, b = w.first[row], w.first[row + 1]
                    kept, at = [], int(block.offsets[row])
                    for s, e in zip(*arrays.runs(hit[a:b])):
                        kept.append(block.data[at : w.starts[a + s]])
                        at = int(w.ends[a + e - 1])
                    kept.append(block.data[at : block.offsets[row + 1]])
                    texts[first + row] = np.concatenate(kept).tobytes().decode()
            if several:
                batch = batch.select(range(len(schema)))
            if texts:
                values = column.to_pylist()
                for row, value in texts.items():
                    values[row] = value
                batch = batch.set_column(place, batch.schema.field(place), pa.array(values, column.type))
            yield batch

    if several:
        numbered = keep(docs.withColumn("_place", F.monotonically_increasing_id()), "numbered")
        found = find(numbered, phrases, "_place", text).where(F.size("hit_words") > 0).select(F.col("_place").alias("_found"), "hit_words")
        joined = numbered.join(found, F.col("_place") == F.col("_found"), "left")
        docs = joined.select(*(numbered[f"`{c}`"] for c in schema.names), found["hit_words"].alias("_hit_words"))
    return docs.mapInArrow(cut, schema)


def contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat benchmark passages, and of which items."""
    found = find(read(spark, data_dir, "documents"), load_phrases(read(spark, data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )
