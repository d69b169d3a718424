"""Finding where long passages of a corpus may repeat, without comparing all of it.

A text is a sequence of units (words or bytes) given by their hashes.  Every
window of ``window`` consecutive units is represented by its anchor: the run of
``gram`` units in it with the least hash.  Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a text falls into a few segments:
maximal runs of windows with the anchor at one place.  Repeats of a window are
then found among the segments of one anchor, and a segment whose anchor stands
nowhere else needs no further look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.sources.tables import keep

_PLACE_BITS = 24
#: Stands for all windows of a text.
_WHOLE = 0xFFFFFFFF


@dataclass
class Segments:
    """Segments in text order: their windows start at starts[i] ... ends[i] - 1; anchor is a hash."""

    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor: np.ndarray


def segments(units: np.ndarray, row: np.ndarray, window: int, gram: int) -> Segments:
    """Segments of consecutive texts; row tells which text a unit is in."""
    n = len(units) - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, np.zeros(0, np.uint64))
    at = np.arange(len(units) - gram + 1)
    hashes = arrays.range_hashes(units, at, at + gram)
    least = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | (at.astype(np.uint64) & np.uint64((1 << _PLACE_BITS) - 1))
    width, size = window - gram + 1, 1  # least of `width` neighbours, by doubling
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: n], least[width - size :][:n])
    whole = row[:n] == row[window - 1 :]
    new = np.concatenate(([True], (least[1:n] != least[: n - 1]) | (row[1:n] != row[: n - 1])))
    starts = np.flatnonzero(whole & (new | np.concatenate(([True], ~whole[:-1]))))
    ends = np.flatnonzero(whole & np.concatenate((new[1:] | ~whole[1:], [True]))) + 1
    place = starts + ((least[starts].astype(np.int64) - starts) & ((1 << _PLACE_BITS) - 1))
    return Segments(row[starts], starts, ends, hashes[place])


@dataclass(frozen=True)
class Units:
    """How texts are read: as words (runs without ASCII white space) or as bytes."""

    words: bool
    window: int
    gram: int

    def of(self, block: arrays.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, row, first byte and end byte of each unit."""
        if self.words:
            w = arrays.words(block, arrays.NOT_SPACE)
            return w.hash, w.row, w.starts, w.ends
        at = np.arange(len(block.data))
        return arrays.byte_values(block.data), np.repeat(np.arange(block.rows), np.diff(block.offsets)), at, at + 1


def _tag(row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return arrays.mix(anchor ^ arrays.mix(row.astype(np.uint64) + np.uint64(1)))


def _rows_of(ids: pa.Array, block: arrays.Block, row: np.ndarray) -> pa.Array:
    return ids.take(pa.array(block.first + row))


def _anchors(docs: DataFrame, key: str, text: str, units: Units) -> DataFrame:
    """(anchor, id, n): anchors of each text, with the number of segments they hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.blocks(batch.column(1)):
                found = segments(*units.of(block)[:2], units.window, units.gram)
                order = np.lexsort((found.anchor, found.row))
                row, anchor = found.row[order], found.anchor[order]
                first = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(anchor) != 0)))) if len(row) else np.zeros(0, np.int64)
                n = np.diff(np.append(first, len(row))).astype(np.int32)
                yield pa.record_batch([pa.array(anchor[first].view(np.int64)), _rows_of(batch.column(0), block, row[first]), pa.array(n)], ["anchor", "id", "n"])

    return docs.select(key, text).mapInArrow(run, f"anchor bigint, id {docs.schema[key].dataType.simpleString()}, n int")


def _contents(marked: DataFrame, units: Units) -> DataFrame:
    """(anchor, id, places, content) of the segments of each text (id, text, anchors)
    whose anchor is among the given ones: the content once, with all units it starts at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column(2)
            for block in arrays.blocks(batch.column(1)):
                unit, row, start, end = units.of(block)
                found = segments(unit, row, units.window, units.gram)
                own = anchors.slice(block.first, block.rows)
                owner, wanted = np.repeat(np.arange(block.rows), own.value_lengths().to_numpy()), own.flatten().to_numpy().view(np.uint64)
                some = np.flatnonzero(np.isin(_tag(found.row, found.anchor), _tag(owner, wanted)))
                last = found.ends[some] + units.window - 1
                content = arrays.range_hashes(unit, found.starts[some], last)
                order = np.lexsort((found.starts[some], content, found.row[some]))
                some, last, content = some[order], last[order], content[order]
                r = found.row[some]
                first = np.flatnonzero(np.concatenate(([True], (np.diff(r) != 0) | (np.diff(content) != 0)))) if len(r) else np.zeros(0, np.int64)
                places = found.starts[some] - np.searchsorted(row, r)
                data, texts = block.data.tobytes(), []
                for a, b in zip(start[found.starts[some[first]]].tolist(), end[last[first] - 1].tolist()):
                    texts.append(data[a:b])
                if units.words:
                    texts = [b" ".join(t.split()) for t in texts]
                places = pa.ListArray.from_arrays(pa.array(np.append(first, len(r)).astype(np.int32)), pa.array(places.astype(np.int32)))
                columns = [pa.array(found.anchor[some[first]].view(np.int64)), _rows_of(batch.column(0), block, r[first]), places, pa.array(texts, pa.binary())]
                yield pa.record_batch(columns, ["anchor", "id", "places", "content"])

    return marked.select("id", "text", "anchors").mapInArrow(run, f"anchor bigint, id {marked.schema['id'].dataType.simpleString()}, places array<int>, content binary")


def _whole_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id) of the texts that equal one with a smaller key: they repeat as a whole
    and take no part in the search."""
    digests = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.unhex(F.sha2(F.col(text).cast("binary"), 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keep(digests.join(first, "digest").where("id > first").select("id").distinct(), "copies")


Search = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]]


def with_repeats(docs: DataFrame, units: Units, search: Search, within: bool, key: str, text: str) -> DataFrame:
    """(id, text, repeats) for every row: repeats lists the places of windows to
    remove as first window << 32 | number of windows, null when there are none.

    ``search`` gets the segments of whole anchors, sorted by anchor, id and place, and
    yields ids, first windows and numbers of windows.  With ``within``, repeats
    inside one text count too."""
    copies = _whole_copies(docs, key, text)
    anchors = _anchors(docs, key, text, units)
    repeated = anchors.groupBy("anchor").agg(F.sum("n" if within else F.lit(1)).alias("n")).where("n > 1")
    shared = keep(repeated.select("anchor"), "anchors")
    marks = anchors.select("anchor", "id").join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    marks = keep(marks.join(copies, "id", "left_anti"), "marks")
    # Both joins below read the texts dealt by id, so Spark shuffles them once.
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).repartition("id")
    dealt = _contents(texts.join(marks, "id"), units).repartition("anchor").sortWithinPartitions("anchor", "id", "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, first, n in search(batches):
            yield pa.record_batch([ids, pa.array(first.astype(np.int64) << 32 | n.astype(np.int64))], ["id", "repeat"])

    found = dealt.mapInArrow(run, f"id {dealt.schema['id'].dataType.simpleString()}, repeat bigint")
    found = found.unionAll(copies.select("id", F.lit(_WHOLE).alias("repeat")))
    return texts.join(found.groupBy("id").agg(F.collect_list("repeat").alias("repeats")), "id", "left")


def removed(repeats: pa.Array, bounds: np.ndarray, window: int) -> np.ndarray:
    """Mask of the units of a block that repeated windows cover; row i has the units bounds[i] to bounds[i + 1] - 1."""
    packed = repeats.flatten().to_numpy()
    row = np.repeat(np.arange(len(repeats)), repeats.value_lengths().fill_null(0).to_numpy())
    start = (packed >> 32) + bounds[row]
    whole = np.where(bounds[row + 1] - bounds[row] >= window, bounds[row + 1], start)
    end = np.where(packed == _WHOLE, whole, start + (packed & 0xFFFFFFFF) + window - 1)
    return arrays.covered(start, end, int(bounds[-1]))
