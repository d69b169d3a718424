"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters and single separators and counted as
n-grams of one to three characters, hashed into a fixed number of slots.  The
model is one matrix of log-probabilities (slots x languages) of fixed size,
broadcast to the tasks; a batch of texts is scored with one gather and one
segmented sum.

Defined cases: a null text and a text without any letter get ``und`` with score
0.  Rows without a label or text don't take part in training; without any
labelled row every text is ``und``.  Of equally likely languages the smallest
name wins.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.tables import in_fold, read, sample_by_label

SLOTS = 1 << 15
SIZES = (1, 2, 3)
SMOOTHING = 0.5
#: Labelled rows of each language that a model is fitted on at most.
TRAINING_ROWS = 4_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, 0 for all other characters."""
    out = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def text_grams(block: arrays.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each n-gram of a block, the row it is in, and the number of letters by row."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    lead = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))[block.offsets]
    row = np.repeat(np.arange(block.rows, dtype=np.int32), np.diff(lead))
    letters = _letters()[points]
    n_letters = np.bincount(row[letters > 0], minlength=block.rows)
    stays = letters > 0
    stays[1:] |= letters[:-1] > 0
    letters, row = letters[stays].astype(np.uint64), row[stays]
    slots, rows, h = [], [], np.zeros(len(letters), np.uint64)
    for k in SIZES:
        n = max(0, len(letters) - k + 1)
        h = (h[:n] + letters[k - 1 :] + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        same = row[:n] == row[k - 1 :]
        slots.append((h[same] >> np.uint64(17)).astype(np.int64) & (SLOTS - 1))
        rows.append(row[:n][same])
    return np.concatenate(slots), np.concatenate(rows), n_letters


@dataclass
class Model:
    classes: list[str]
    log_p: np.ndarray  # slots x classes
    prior: np.ndarray

    def posteriors(self, block: arrays.Block) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each class for each row (rows x classes), and the number of letters by row."""
        slots, rows, n_letters = text_grams(block)
        score = np.stack([np.bincount(rows, self.log_p[slots, c], block.rows) for c in range(len(self.classes))], 1) + self.prior
        p = np.exp(score - score.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True), n_letters


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
        max_rows: int = TRAINING_ROWS) -> Model | None:
    """Naive Bayes over the rows that have a text and a label; None without any.
    Of each label, at most about max_rows rows are used, and all rows of a label
    that has no more; the prior counts all rows.  Counting is done by Spark; what
    reaches the driver is bounded by the number of slots and labels."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    rows, sizes = sample_by_label(rows.select(key, text, label), key, label, max_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for block in arrays.blocks(batch.column(0)):
                slots, row, _ = text_grams(block)
                own = np.array(labels[block.first : block.first + block.rows], object)[row]
                for name in set(labels[block.first : block.first + block.rows]):
                    totals[name] = totals.get(name, 0) + np.bincount(slots[own == name], minlength=SLOTS)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["label", "slot", "n"])

    counts = rows.select(text, label).mapInArrow(count, "label string, slot bigint, n bigint")
    got = counts.groupBy("label", "slot").agg(F.sum("n").alias("n")).toPandas()
    if not sizes:
        return None
    classes = sorted(sizes)
    table = np.full((SLOTS, len(classes)), SMOOTHING)
    table[got["slot"], got["label"].map({c: i for i, c in enumerate(classes)})] += got["n"]
    prior = np.array([sizes[c] for c in classes], float)
    return Model(classes, np.log(table / table.sum(0)), np.log(prior / prior.sum()))


def predict(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row of docs; the pass is narrow."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for block in arrays.blocks(batch.column(1)) if m else ():
                p, letters = m.posteriors(block)
                some, at = letters > 0, slice(block.first, block.first + block.rows)
                names[at] = np.where(some, np.array(m.classes, object)[p.argmax(1)], UNKNOWN)
                scores[at] = np.where(some, p.max(1), 0.0)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, lang_pred string, score double")


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    found = predict(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
