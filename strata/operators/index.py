"""Inverted indexes of log records on one field.

The index proper is a table of posting rows (key plus the record), written
partitioned by a hash bucket of the key and range-sorted by (bucket, key,
file, line_no).  A lookup computes the key's bucket and reads that one
partition folder.  Range partitioning balances the write even when one key
(a busy client) holds a large share of the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.logs import LOG_FIELDS, TABLE_SCHEMA

INDEX_FIELDS = ("debug_level", "ts", "download_id", "retrieval_stage")
BUCKETS = 64


def check_field(field: str) -> None:
    """Reject unknown index fields before any data is read."""
    if field not in INDEX_FIELDS:
        raise ValueError(f"cannot index on {field!r}; choose one of {', '.join(INDEX_FIELDS)}")


def key_text(field: str) -> Column:
    """The field as index key text; timestamps as 'yyyy-MM-dd HH:mm:ss' (the
    session zone is pinned to UTC by the readers)."""
    if field == "ts":
        return F.date_format(F.col("ts"), "yyyy-MM-dd HH:mm:ss")
    return F.col(field)


def bucket_of(key: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_index(records: DataFrame, field: str, path: str, buckets: int = BUCKETS) -> None:
    check_field(field)
    keyed = records.withColumn("key", key_text(field)).withColumn("bucket", bucket_of(F.col("key"), buckets))
    (
        keyed.repartitionByRange("bucket", "key", "file", "line_no")
        .sortWithinPartitions("bucket", "key", "file", "line_no")
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All posting rows; repo is null in an index of plain records.  The declared
    schema keeps an index without any posting readable."""
    return spark.read.schema(f"{TABLE_SCHEMA}, repo string, key string, bucket int").parquet(path)


def lookup(spark: SparkSession, path: str, value: str, buckets: int = BUCKETS) -> DataFrame:
    """Posting rows of one key, reading only its bucket's partition."""
    b = spark.range(1).select(bucket_of(F.lit(value), buckets)).first()[0]
    return read_index(spark, path).where((F.col("bucket") == F.lit(b)) & (F.col("key") == F.lit(value)))


def postings_arrays(index: DataFrame) -> DataFrame:
    """One row per key with its postings sorted by (file, line_no).  Note: a
    key's array is built in one task, so this view suits selective keys; the
    posting-row table is the scalable form."""
    rec = F.struct("file", "line_no", *LOG_FIELDS)
    return index.groupBy("key").agg(F.sort_array(F.collect_list(rec)).alias("postings"))


def distinct_postings(records: DataFrame, field: str) -> DataFrame:
    """One row per key with its distinct five-field records, sorted."""
    check_field(field)
    rec = F.struct(*LOG_FIELDS)
    keyed = records.select(key_text(field).alias("key"), rec.alias("rec")).distinct()
    return keyed.groupBy("key").agg(F.sort_array(F.collect_list("rec")).alias("postings"))


def preview(records: DataFrame, field: str, n: int = 10) -> DataFrame:
    """The first n (key, record) pairs by key, file, line_no (per-task top-n)."""
    check_field(field)
    return (
        records.select(key_text(field).alias("key"), "file", "line_no", *LOG_FIELDS)
        .orderBy("key", "file", "line_no")
        .limit(n)
    )
