"""Removing repeated byte strings by sorting suffixes with prefix doubling.

A byte is removed when a string of ``window`` bytes that covers it also starts
earlier: in a document with a smaller key, or further ahead in the same one.
Spark deals the stretches of text that may repeat by their anchors (see
``strata.llm.passages``), so equal strings meet in one task.  There their suffixes
are ranked by a short prefix, then pairs of ranks at growing offsets are sorted and
ranked anew, which doubles the compared length each time, until a suffix is unique
or the window's length is reached.

Defined cases: null and empty texts have no bytes; texts shorter than a window
lose nothing; strings never reach from one text into the next.  Strings are judged
on the input, not on what is left.  The rest may be no valid UTF-8, as
characters can be cut, and is returned as binary.  Keys must be unique.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm import arrays, passages
from strata.llm.tables import read

WINDOW = 100
GRAM = 24
#: Bytes of different contents that are sorted together, whole anchors each.
SORT_BYTES = 2 << 20


def _rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the values, rank of each in that order, and whether each is unique there."""
    order = np.argsort(values, kind="stable")
    new = np.concatenate(([True], np.diff(values[order]) != 0))
    return order, np.cumsum(new), new & np.append(new[1:], True)


def starts_earlier(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For each of the (ascending) starts, whether its string of window bytes also begins at an earlier one."""
    size = min(8, window)
    padded = np.append(data, np.zeros(window, np.uint8)).astype(np.uint64)
    prefix = np.zeros(len(data), np.uint64)
    for i in range(size):
        prefix = prefix << np.uint64(8) | padded[i : i + len(data)]
    order, ranks, unique = _rank(prefix)
    rank = np.zeros(len(data) + window, np.int64)
    rank[order] = ranks
    open_ = np.sort(order[~unique])
    while size < window and len(open_):
        step = min(size, window - size)
        order, ranks, unique = _rank(rank[open_] << 32 | rank[open_ + step])
        rank[open_[order]] = ranks + rank.max()
        open_, size = np.sort(open_[order[~unique]]), size + step
    order, _, _ = _rank(rank[starts])
    again = np.zeros(len(starts), bool)
    again[order[1:]] = np.diff(rank[starts][order]) == 0
    return again


def _search(window: int):
    def solve(rows: list[tuple], contents: list[bytes], kind: pa.DataType) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """rows: (id, places, number of the content if it is new, windows)."""
        data = np.frombuffer(b"".join(contents), np.uint8)
        size = np.array([len(c) for c in contents])
        begin = np.cumsum(size) - size
        n = size - window + 1
        starts = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        again = starts_earlier(data, starts, window)
        # A gap between contents keeps runs of neighbouring contents apart.
        spread = np.zeros(n.sum() + len(n), bool)
        spread[np.arange(n.sum()) + np.repeat(np.arange(len(n)), n)] = again
        run_start, run_end = arrays.runs(spread)
        own_start = np.cumsum(n + 1) - n - 1
        first_run = np.searchsorted(run_start, np.append(own_start, len(spread))).tolist()
        run_start, run_end, own_start = run_start.tolist(), run_end.tolist(), own_start.tolist()
        ids, first, number = [], [], []
        for key, places, new, windows in rows:
            if new is not None:
                for r in range(first_run[new], first_run[new + 1]):
                    ids.append(key)
                    first.append(places[0] + run_start[r] - own_start[new])
                    number.append(run_end[r] - run_start[r])
                places = places[1:]
            for place in places:
                ids.append(key)
                first.append(place)
                number.append(windows)
        return pa.array(ids, kind), np.array(first, np.int64), np.array(number, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        anchor, seen, rows, contents, size, kind = None, set(), [], [], 0, None
        for batch in batches:
            kind = batch.column(1).type
            for a, key, places, content in zip(*(c.to_pylist() for c in batch.columns)):
                if a != anchor:
                    anchor, seen = a, set()
                    if size > SORT_BYTES:
                        yield solve(rows, contents, kind)
                        rows, contents, size = [], [], 0
                new = None
                if content not in seen:
                    seen.add(content)
                    new, size = len(contents), size + len(content)
                    contents.append(content)
                rows.append((key, places, new, len(content) - window + 1))
        if rows:
            yield solve(rows, contents, kind)

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): kept holds the remaining bytes, n_spans counts the removed runs."""
    units = passages.Units(False, window, min(GRAM, window))
    marked = passages.with_repeats(docs, units, _search(window), True, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, n_removed, n_spans, kept = [], [], [], []
            for block in arrays.blocks(batch.column(1)):
                gone = passages.removed(batch.column(2).slice(block.first, block.rows), block.offsets, window)
                for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
                    own = gone[a:b]
                    n_bytes.append(b - a)
                    n_removed.append(int(own.sum()))
                    n_spans.append(len(arrays.runs(own)[0]))
                    kept.append(block.data[a:b][~own].tobytes())
            columns = [pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.record_batch([batch.column(0), *columns], [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_strings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many bytes repeat earlier text, and a digest of the rest."""
    return remove_repeats(read(spark, data_dir, "documents")).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
