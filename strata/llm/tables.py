"""Reading corpus tables and choosing rows of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of a key, written as text, leaves the given remainder."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows if there are at most max_rows, else about max_rows of them,
    chosen by a hash of the key and so the same ones in every run."""
    n = df.count()
    if n <= max_rows:
        return df
    scale = 1 << 30
    return df.where(F.pmod(F.xxhash64(key), F.lit(scale)) < int(scale * max_rows / n))


def sample_by_label(df: DataFrame, key: str, label: str, max_rows: int) -> tuple[DataFrame, dict]:
    """Of each label all rows if there are at most max_rows, else about max_rows of
    them, chosen as in bounded_sample; and the number of rows of each label."""
    sizes = {name: n for name, n in df.groupBy(label).count().collect()}
    scale = 1 << 30
    shares = [F.lit(x) for name, n in sizes.items() for x in (name, int(scale * min(1.0, max_rows / n)))]
    chosen = df.where(F.pmod(F.xxhash64(key), F.lit(scale)) < F.create_map(*shares)[F.col(label)]) if sizes else df
    return chosen, sizes
