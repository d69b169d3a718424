"""Quality classification by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  A text that resembles one side compresses better with that side's
dictionary, so the difference of its two compressed sizes, relative to the
larger one, tells the sides apart.  Together with the two compression ratios,
which give away endless repetition, it is calibrated to a probability by
logistic regression on labelled rows that did not enter a dictionary.

Texts are compressed whole, in pieces of fixed size, so that a long text cannot
outgrow the dictionary's influence and memory stays bounded.

Defined cases: a null or empty text scores 0.  Without labelled rows of both
sides every other text scores the share of good rows (1 without any labels).
Labels of unknown documents and null labels are ignored.  ``keep_good`` keeps all
columns whatever their names, and repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.tables import bounded_sample, in_fold, read

PIECE_BYTES = 2048
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Labelled rows that a model is fitted on at most, for each side.
TRAINING_ROWS = 4000
#: Characters taken from each row for a dictionary at most, from a place set by a hash.
TRAINING_CHARS = 8192
THRESHOLD = 0.3


@dataclass
class Model:
    dictionaries: tuple[bytes, bytes]  # good, bad; empty when nothing separates the sides
    weights: np.ndarray
    prior: float

    def scores(self, column: pa.Array) -> np.ndarray:
        if not self.dictionaries[0]:
            return np.where(pc.binary_length(column.fill_null("")).to_numpy(zero_copy_only=False) > 0, self.prior, 0.0)
        x = features(column, self.dictionaries)
        return np.where(x[:, 0] > 0, 1 / (1 + np.exp(-np.clip(design(x) @ self.weights, -40, 40))), 0.0)


def features(column: pa.Array, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Bytes of each text, and its compressed size with the good and the bad dictionary."""
    compress = [
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False).compress
        for d in dictionaries
    ]
    data, at = arrays.string_buffer(column)
    out = np.zeros((len(column), 3))
    for i in range(len(column)):
        for start in range(at[i], at[i + 1], PIECE_BYTES):
            piece = data[start : min(start + PIECE_BYTES, at[i + 1])]
            out[i] += len(piece), len(compress[0](piece)), len(compress[1](piece))
    return out


def design(x: np.ndarray) -> np.ndarray:
    """Size difference, both compression ratios, and a constant."""
    n, good, bad = np.maximum(x, 1).T
    return np.stack([10 * (good - bad) / np.maximum(good, bad), good / n, bad / n, np.ones(len(x))], 1)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Newton's method; the small penalty keeps separable data finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty * np.eye(len(w)), x.T @ (p - y) / len(x) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        max_rows: int = TRAINING_ROWS) -> Model:
    """Model from at most about max_rows labelled documents of each side; half
    of them feed the dictionaries, the other half the calibration."""
    labels = labels.select(key, F.col(label).cast("int").alias("_side")).where(F.col(key).isNotNull())
    sample = None
    for side in (1, 0):
        own = bounded_sample(labels.where(F.col("_side") == side), key, max_rows)
        sample = own if sample is None else sample.unionAll(own)
    length = F.length(text)
    start = F.pmod(F.xxhash64(key), F.greatest(length - TRAINING_CHARS, F.lit(1))).cast("int") + 1
    rows = (
        docs.select(key, text).join(F.broadcast(sample), key).where(length > 0)
        .select("_side", F.substring(F.col(text), start, F.lit(TRAINING_CHARS)).alias("part"), (F.pmod(F.xxhash64(key, F.lit("half")), F.lit(2)) == 0).alias("calibrates"))
        .orderBy(F.xxhash64(key)).toPandas()
    )
    if rows["_side"].nunique() < 2:
        return Model((b"", b""), np.zeros(4), float(rows["_side"].mean()) if len(rows) else 1.0)
    prior = labels.where(F.col("_side").isin(0, 1)).agg(F.avg("_side")).first()[0]
    parts = [rows.loc[(rows["_side"] == side) & ~rows["calibrates"], "part"] for side in (1, 0)]
    dictionaries = tuple(_dictionary(list(p)) for p in parts)
    if not all(dictionaries) or rows.loc[rows["calibrates"], "_side"].nunique() < 2:
        return Model((b"", b""), np.zeros(4), prior)
    held = rows[rows["calibrates"]]
    y = held["_side"].to_numpy(float)
    weights = _logistic(design(features(pa.array(held["part"], pa.string()), dictionaries)), y)
    # The sample holds as many rows of either side; the constant carries the labels' true shares.
    weights[3] += np.log(prior / (1 - prior)) - np.log(y.mean() / (1 - y.mean()))
    return Model(dictionaries, weights, prior)


def _dictionary(texts: list[str]) -> bytes:
    pieces = [b[i : i + PIECE_BYTES] for b in (t.encode() for t in texts) for i in range(0, len(b), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text for the trainer: the text itself serves as the dictionary
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], [key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Model, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of docs that score at least threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(place)) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    found = score(docs, fit(docs, read(spark, data_dir, "labels").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
