"""Word search over sentences: an index written once, and ranked answers from it.

The index is a folder of three tables: ``postings`` (one row per word and sentence,
in partitions by a hash of the word), ``sentences`` (sorted by place) and ``totals``.
A search reads the partitions of its own words and the sentences that it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions import text as T
from strata.operators.index import bucket_of
from strata.sources.tables import write_table

#: Weight of repeated words, and how far long sentences count less.
REPEATS, LENGTH_SHARE = 1.2, 0.75


def write_word_index(sentences: DataFrame, path: str) -> None:
    """Index (file, line_no, sentence); sentences without words are left out."""
    words = sentences.withColumn("words", T.tokens(F.col("sentence"))).where(F.size("words") > 0)
    place = ["file", "line_no"]
    postings = words.select(*place, F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = postings.groupBy("word", *place, "length").agg(F.count(F.lit(1)).alias("times")).withColumn("bucket", bucket_of(F.col("word")))
    order = ["bucket", "word", *place]
    write_table(postings.repartitionByRange(*order).sortWithinPartitions(*order), f"{path}/postings", ["bucket"])
    write_table(words.select(*place, "sentence").repartitionByRange(*place).sortWithinPartitions(*place), f"{path}/sentences")
    write_table(words.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean_length")), f"{path}/totals")


def search(spark: SparkSession, path: str, query: str, k: int = 100) -> DataFrame:
    """The k sentences most relevant to the query's words (BM25), ranked; ties go by place."""
    asked = spark.range(1).select(F.explode(F.array_distinct(T.tokens(F.lit(query)))).alias("word")).select("word", bucket_of(F.col("word")).alias("bucket")).collect()
    n, mean_length = spark.read.parquet(f"{path}/totals").first()
    postings = spark.read.schema("word string, file string, line_no bigint, length int, times bigint, bucket int").parquet(f"{path}/postings")
    found = postings.where(F.col("bucket").isin([a.bucket for a in asked]) & F.col("word").isin([a.word for a in asked]))
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (n - F.col("d") + 0.5) / (F.col("d") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length)
    weight = rarity * (REPEATS + 1) * F.col("times") / (F.col("times") + REPEATS * length)
    scores = found.join(F.broadcast(holding), "word").groupBy("file", "line_no").agg(F.round(F.sum(weight), 6).alias("score"))
    order = [F.col("score").desc(), "file", "line_no"]
    best = spark.createDataFrame(scores.orderBy(*order).limit(k).collect(), "file string, line_no bigint, score double")
    places = [{r[i] for r in best.collect()} for i in (0, 1)]
    texts = spark.read.parquet(f"{path}/sentences").where(F.col("file").isin(places[0]) & F.col("line_no").isin(places[1]))
    return texts.join(F.broadcast(best), ["file", "line_no"]).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "file", "line_no", "score", "sentence"
    )
