"""Training corpus pipeline: from raw documents to a clean, weighted corpus.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns it was given; the last one adds ``copies``, how often to draw each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact, mixing, near, quality
from strata.llm.tables import read
from strata.sources.tables import keep


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labels rejects."""
    return quality.keep_good(docs, quality.fit(docs, read(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts that differ in white space at most, keep the longest."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that hang together by near copies, keep the first."""
    return near.drop_near_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    clean = decontaminate.remove(docs, decontaminate.load_phrases(read(spark, data_dir, "benchmark")))
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents at rates that bring the languages closer to equal shares."""
    return mixing.mix(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("language mix", mix_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order; each one's result is written and read again as the next one's input."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
