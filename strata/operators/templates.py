"""Message templates: log messages with their variable words left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import DEFAULT_HOT_SHARE, skew_aware_join

#: Records of one stage that a task reads without trouble.
LEAST_RECORDS = 1_000_000


def _stages(records: DataFrame) -> DataFrame:
    return records.groupBy("retrieval_stage").agg(F.count(F.lit(1)).alias("total"))


def frequent_stages(records: DataFrame, least_records: int = LEAST_RECORDS) -> DataFrame:
    """(retrieval_stage, _rows, _columns): into how many parts joins cut each frequent stage.

    Most records belong to a few stages, which would each go to a single task."""
    total = _stages(records)
    piece = F.greatest(F.lit(DEFAULT_HOT_SHARE) * total.agg(F.sum("total")).scalar(), F.lit(float(least_records)))
    parts = total.withColumn("_rows", F.ceil(F.col("total") / piece)).where("_rows > 1")
    return parts.select("retrieval_stage", "_rows", F.lit(1).cast("long").alias("_columns"))


def constant_words(records: DataFrame, one_in: int = 50, least_records: int = LEAST_RECORDS) -> DataFrame:
    """(retrieval_stage, constants): for each position in a message, the words that at least
    one in ``one_in`` of the stage's records have there; null for a stage without any.

    Words are counted by map-side sums.  At most ``one_in`` words of a position can be
    constant, so a stage's row grows with its longest message alone."""
    total = _stages(records)
    words = records.select("retrieval_stage", F.posexplode(F.split("rest", " ")).alias("pos", "word"))
    counts = words.groupBy("retrieval_stage", "pos", "word").agg(F.count(F.lit(1)).alias("n"))
    often = skew_aware_join(counts, total, "retrieval_stage", hot=frequent_stages(records, least_records))
    places = often.where(F.col("n") * one_in >= F.col("total")).groupBy("retrieval_stage", "pos").agg(F.collect_set("word").alias("words"))
    by_stage = places.groupBy("retrieval_stage").agg(F.map_from_entries(F.collect_list(F.struct("pos", "words"))).alias("at"), F.max("pos").alias("last"))
    none = F.array().cast("array<string>")
    constants = by_stage.select("retrieval_stage", F.transform(F.sequence(F.lit(0), "last"), lambda i: F.coalesce(F.try_element_at("at", i), none)).alias("constants"))
    return total.select("retrieval_stage").join(constants, "retrieval_stage", "left")


def message_templates(records: DataFrame, one_in: int = 50, least_records: int = LEAST_RECORDS) -> DataFrame:
    """Templates per stage with the number of their records and the first and last time seen.

    records: (retrieval_stage, rest, ts), one row per record; read several times."""
    constants = constant_words(records, one_in, least_records)
    known = skew_aware_join(records, constants, "retrieval_stage", hot=frequent_stages(records, least_records))
    keep = F.transform(F.split("rest", " "), lambda word, i: F.when(F.array_contains(F.get("constants", i), word), word).otherwise("*"))
    return known.select("retrieval_stage", F.array_join(keep, " ").alias("template"), "ts").groupBy("retrieval_stage", "template").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
