"""Indexed sentences, tokens and word-pair counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions import text as T
from strata.operators.logs import computed
from strata.sources.lines import strip_cr


def split_sentences(lines: DataFrame) -> DataFrame:
    """(file, line_no, line) -> sentence_id, sentence (NULL when the line has no TAB)."""
    f = F.split(strip_cr(F.col("line")), "\t", -1)
    return lines.select(
        "file", "line_no", strip_cr(F.col("line")).alias("value"),
        F.when(F.size(f) >= 2, F.get(f, 0)).alias("sentence_id"),
        F.when(F.size(f) >= 2, F.get(f, 1)).alias("sentence"),
    )


def sentences(lines: DataFrame) -> DataFrame:
    return split_sentences(lines).where(F.col("sentence").isNotNull()).select("file", "line_no", "sentence_id", "sentence")


def sentence_rejects(lines: DataFrame) -> DataFrame:
    return split_sentences(lines).where(F.col("sentence").isNull()).select(
        "file", "line_no", F.col("value").alias("line"), F.lit("fields").alias("reason")
    )


def token_rows(df: DataFrame, text_col: str, key_cols: list[str]) -> DataFrame:
    """One row per token with its 0-based position."""
    return df.select(*key_cols, F.posexplode(T.tokens(F.col(text_col))).alias("pos", "token")).select(
        *key_cols, F.col("pos").cast("int").alias("pos"), "token"
    )


def pair_counts(df: DataFrame, text_col: str, mode: str = "adjacent") -> DataFrame:
    """Count word pairs within each text: 'adjacent' pairs or 'anchored'
    (first word, later word) pairs.  Each text is split once; pairs are built per
    row from its token array, exploded, and counted with map-side partial
    aggregation, so common pairs are combined before the shuffle."""
    toks = F.col("_tokens")
    pairs = T.adjacent_pairs(toks) if mode == "adjacent" else T.anchored_pairs(toks)
    return computed(df.select(text_col), _tokens=T.tokens(F.col(text_col))).select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))


def token_counts(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(F.explode(T.tokens(F.col(text_col))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )


def top_pairs(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent pairs, ties to the smaller pair, ranked 1..k.
    The limit runs as a per-task top-k before one small final sort."""
    top = counts.orderBy(F.col("n").desc(), F.col("pair").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("pair").asc()))
    return top.select(rank.cast("int").alias("rank"), "pair", "n")


def pair_association(counts: DataFrame, min_n: int = 5) -> DataFrame:
    """Lift of each adjacent pair seen at least ``min_n`` times: its count relative
    to what its words' counts in first and second place would give by chance.
    Rarer pairs still count towards the words.  ``counts`` is read several times."""
    words = counts.select("pair", "n", F.substring_index("pair", " ", 1).alias("first"), F.substring_index("pair", " ", -1).alias("second"))
    first = words.groupBy("first").agg(F.sum("n").cast("double").alias("n_first"))
    second = words.groupBy("second").agg(F.sum("n").cast("double").alias("n_second"))
    total = counts.agg(F.sum("n").cast("double")).scalar()
    lift = F.col("n") * total / (F.col("n_first") * F.col("n_second"))
    return words.where(F.col("n") >= min_n).join(first, "first").join(second, "second").select("pair", "n", lift.alias("lift"))


def write_counts_text(counts: DataFrame, key: str, path: str) -> None:
    """Write 'key TAB count' lines, sorted by key within each output file.
    Fails when the folder already exists (errorifexists)."""
    (
        counts.sortWithinPartitions(key)
        .select(F.concat_ws("\t", F.col(key), F.col("n").cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
