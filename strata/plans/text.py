"""Word-pair counting jobs over indexed sentences and log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import search as search_ops
from strata.operators import text as ops
from strata.operators.logs import once
from strata.plans.common import SENTENCES, materialize, raw_lines, repeated_logs
from strata.session import new_work_dir
from strata.sources.tables import write_table


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sentences(raw_lines(spark, data_dir, SENTENCES))


def sentence_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed sentences; lines without a TAB are written to a quarantine."""
    lines = raw_lines(spark, data_dir, SENTENCES)
    out = new_work_dir(spark, "sentence_load")
    write_table(ops.sentence_rejects(lines), f"{out}/sentence_quarantine")
    write_table(ops.sentences(lines), f"{out}/sentences")
    return spark.read.parquet(f"{out}/sentences")


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.token_rows(_sentences(spark, data_dir), "sentence", ["file", "line_no"])


def anchored_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pair_counts(_sentences(spark, data_dir), "sentence", mode="anchored")


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pair_counts(_sentences(spark, data_dir), "sentence", mode="adjacent")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.token_counts(_sentences(spark, data_dir), "sentence")


def top_bigrams(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return ops.top_pairs(ops.pair_counts(_sentences(spark, data_dir), "sentence"), k)


def word_pair_association(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Adjacent word pairs scored by how far they exceed chance, to find fixed phrases."""
    return ops.pair_association(materialize(bigram_counts(spark, data_dir)), min_n)


def log_message_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs over the messages of valid log records."""
    return ops.pair_counts(once(repeated_logs(spark, data_dir), rest=F.col("rest")), "rest", mode="adjacent")


def word_pair_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word-pair job end to end: (first word, later word) counts written as
    'pair TAB count' text into a new folder (the write fails if it exists)."""
    out = out_dir or new_work_dir(spark, "word_pair_counts")
    counts = ops.pair_counts(_sentences(spark, data_dir), "sentence", mode="anchored")
    ops.write_counts_text(counts, "pair", out)
    return (
        spark.read.text(out)
        .selectExpr("split(value, '\\t', 2) AS f")
        .selectExpr("f[0] AS pair", "CAST(f[1] AS BIGINT) AS n")
    )


def sentence_search(spark: SparkSession, data_dir: str, query: str = "mika neka ruka", k: int = 100, index: str | None = None) -> DataFrame:
    """The sentences most relevant to a few words.  Without an index to ask, one is written first."""
    if index is None:
        index = new_work_dir(spark, "word_index")
        search_ops.write_word_index(_sentences(spark, data_dir), index)
    return search_ops.search(spark, index, query, k)
