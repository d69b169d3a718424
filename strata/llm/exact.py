"""Exact deduplication by recipes of content-defined chunks.

Every text, without its white space, is cut into chunks at places that its
content sets, and its recipe is the list of its chunks' fingerprints.  Texts are
equal exactly if their chunks are, one by one.  So:

1. One pass over the documents leaves light rows: recipe, length, digest.
2. Each different chunk is shuffled once, whatever the number of documents that
   hold it, to verify the fingerprints: one that stands for two different chunks
   is a clash.
3. Documents whose recipes agree are copies.  A document with a clashing
   fingerprint (practically none) is told apart by its text instead.

Long documents never move as a whole.  All steps are DataFrame operations.

Defined cases: a null text counts as empty, and all empty texts are equal.  Of
equal texts, the one with the most characters stays, then the one with the
smallest key; rows that repeat a key and a text share one fate, and a null key
counts as the smallest.  Other columns are ignored by ``copies`` and kept by ``drop_copies``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.sources.tables import keep

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A chunk ends after the first of these pairs past its least length, or at its greatest length.
CHUNKS = r"(?s).{512,2048}?(?:[aeiou][dlm]|[^\x00-\x7F])|.{2048}|.+"


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def copies(docs: DataFrame, key: str = "doc_id", text: str = "text", fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: key, keep_id (the key that stays), group_size, kept, text_sha256."""
    plain = docs.select(F.col(key).alias("_key"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("_chars"), normalised(F.col(text)).alias("_text"))
    chunked = plain.withColumn("_chunks", F.regexp_extract_all("_text", F.lit(CHUNKS), F.lit(0)))
    recipes = keep(
        chunked.select("_key", "_chars", F.transform("_chunks", lambda c: fingerprint(c)).alias("_recipe"), F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")),
        "recipes",
    )
    clashes = (
        chunked.select(F.explode("_chunks").alias("_chunk")).select(fingerprint(F.col("_chunk")).alias("_print"), "_chunk").distinct()
        .groupBy("_print").count().where("count > 1").select("_print")
    )
    # Written first: its known, tiny size lets the next join leave the texts where they are.
    unclear = keep(recipes.select("_key", F.explode("_recipe").alias("_print")).join(clashes, "_print", "left_semi").select("_key").distinct(), "clashes")
    told_apart = plain.join(unclear, "_key", "left_semi").select("_key", F.col("_text").alias("_exact")).distinct()
    rows = recipes.join(told_apart, "_key", "left").withColumn("_exact", F.coalesce("_exact", F.lit("")))
    same = ["_recipe", "_exact"]
    groups = rows.groupBy(*same).agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("_chars")).alias("c"), F.col("_key").alias("k"))).alias("_first"))
    return rows.join(groups, same).select(
        F.col("_key").alias(key), F.col("_first.k").alias("keep_id"), "group_size", F.col("_key").eqNullSafe(F.col("_first.k")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs without the rows of which an equal text stays elsewhere.  Rows are told by
    key and text, so that another text under the same key stays."""
    gone = copies(docs, key, text).where("NOT kept").select(F.col(key).alias("_gone"), F.xxhash64("text_sha256").alias("_digest")).distinct()
    # Written first: while this table is small, Spark leaves the texts where they are.
    gone = keep(gone, "dropped")
    digest = F.xxhash64(F.sha2(normalised(docs[text]).cast("binary"), 256))
    return docs.join(gone, docs[key].eqNullSafe(gone["_gone"]) & (digest == gone["_digest"]), "left_anti")


def copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return copies(read(spark, data_dir, "documents"))
