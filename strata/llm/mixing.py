"""Mixing documents to target domain weights with soft membership.

A classifier learned from the labelled rows gives every document a posterior over
the domains, so documents without a label, or between domains, count in part for
each.  Then every document gets a non-negative rate, such that the expected words
of each domain (rate x words x posterior, summed over the corpus) match the
targets: a least-squares problem solved by projected gradient descent from rate 1.
A turn is one distributed pass over (words, posterior) that returns one sum per
domain; the rates themselves follow from the few steps taken so far and are never
gathered.

Defined cases: a null or empty text has no words and rate 1.  A target of 0 removes
what surely belongs to the domain; targets of unknown domains, and targets that sum
to 0, raise an error.  Without any labelled row all rates are 1.  Equal texts get
equal rates; how often a row is drawn also depends on its key, which may be null or
repeated.  Documents keep all their columns in ``mix``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from strata.llm import arrays, language
from strata.llm.tables import read
from strata.sources.tables import keep

TURNS = 60
TOLERANCE = 1e-5
#: Exponent that flattens the present shares into default targets.
FLATTEN = 0.5


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def memberships(docs: DataFrame, model: language.Model, text: str, carried: list[str]) -> DataFrame:
    """(row, n_words, posterior) for every row, where row holds the carried columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, p = [np.zeros(0, np.int64)], [np.zeros((0, len(shared.value.classes)))]
            for block in arrays.blocks(batch.column(1)):
                n.append(arrays.word_counts(block, arrays.NOT_SPACE))
                p.append(shared.value.posteriors(block)[0])
            p = np.concatenate(p)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, p.size + 1, p.shape[1], dtype=np.int32)), pa.array(p.ravel()))
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(n)), lists], ["row", "n_words", "posterior"])

    rows = docs.select(F.struct(*(f"`{c}`" for c in carried)).alias("row"), text)
    return rows.mapInArrow(run, StructType([rows.schema["row"]]).add("n_words", LongType()).add("posterior", ArrayType(DoubleType())))


def rates(posterior: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rate of each row after the given steps from rate 1, never below 0."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(0.0, rate - posterior @ step)
    return rate


def _sums(members: DataFrame, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Expected words by domain at the present rates, and the posteriors' second moments weighted by words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                n, p = batch.column(0).to_numpy().astype(float), _matrix(batch.column(1))
                own = np.concatenate([(n * rates(p, steps)) @ p, ((p.T * n) @ p).ravel()])
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    rows = members.select("n_words", "posterior").mapInArrow(run, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect()
    flat = np.array([total for _, total in sorted(rows)])
    d = int((np.sqrt(1 + 4 * len(flat)) - 1) / 2)
    return flat[:d], flat[d:].reshape(d, d)


def solve(members: DataFrame, domains: list[str], targets: dict[str, float] | None = None) -> list[np.ndarray]:
    """Steps that lead from rate 1 to rates whose expected words have the target
    shares, with the corpus's number of words in total.  Without targets, the
    present shares are flattened by the exponent FLATTEN."""
    words, moments = _sums(members.where("n_words > 0"), [])
    if not len(words):
        return []
    total = words.sum()
    if targets is None:
        wanted = (words / total) ** FLATTEN
    else:
        if set(targets) - set(domains) or sum(targets.values()) <= 0:
            raise ValueError(f"targets must be weights of {domains}")
        wanted = np.array([targets.get(d, 0.0) for d in domains])
    wanted = wanted / wanted.sum()
    moments = moments / total
    scale = 1 / np.sqrt(np.maximum(np.diag(moments), 1e-12))
    pace = scale**2 / np.linalg.eigvalsh(moments * scale * scale[:, None]).max()
    steps: list[np.ndarray] = []
    for _ in range(TURNS):
        excess = words / total - wanted
        if np.abs(excess).max() < TOLERANCE:
            break
        steps.append(pace * excess)
        words, _ = _sums(members.where("n_words > 0"), steps)
    return steps


def _weighed(docs: DataFrame, targets: dict[str, float] | None, domain: str, key: str, text: str, carried: list[str]) -> DataFrame:
    """(row, n_words, domain, rate, copies) for every row, where row holds the carried columns, the key among them."""
    model = language.fit(docs, text, domain, key) or language.Model([""], np.zeros((language.SLOTS, 1)), np.zeros(1))
    members = keep(memberships(docs, model, text, carried), "memberships")
    steps, domains = solve(members, model.classes, targets), model.classes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, p = batch.column(1).to_numpy(), _matrix(batch.column(2)) if len(batch) else np.zeros((0, 1))
            names = pa.array(np.array(domains, object)[p.argmax(1)], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), names, pa.array(np.where(n > 0, rates(p, steps), 1.0) if len(batch) else np.zeros(0))],
                                  ["row", "n_words", "domain", "rate"])

    schema = StructType([members.schema["row"]]).add("n_words", LongType()).add("domain", StringType()).add("rate", DoubleType())
    rated = members.mapInArrow(run, schema)
    luck = F.pmod(F.xxhash64(F.col("row")[key], F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + luck).cast("int"))


def weigh(docs: DataFrame, targets: dict[str, float] | None = None, domain: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, domain, rate, copies) for every row: its likeliest domain, its
    rate, and how often to draw it: the rate rounded up or down by a hash of the
    key, so that the mean is kept."""
    return _weighed(docs, targets, domain, key, text, [key]).select(F.col("row")[key].alias(key), "n_words", "domain", "rate", "copies")


def mix(docs: DataFrame, targets: dict[str, float] | None = None, domain: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs that are drawn at least once, with the column ``copies`` (an older one of that name is replaced)."""
    carried = [c for c in docs.columns if c != "copies"]
    return _weighed(docs, targets, domain, key, text, carried).where("copies > 0").select("row.*", "copies")


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of every document that brings the languages closer to equal shares."""
    return weigh(read(spark, data_dir, "documents"))
