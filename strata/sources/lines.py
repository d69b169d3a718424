"""Raw line tables.

Every raw input arrives as the lines of text files, stored as a table with
three columns: ``file`` (source file name), ``line_no`` (1-based line number)
and ``line`` (text without the newline, possibly ending in a carriage
return).  Rows that agree on (file, line_no) are exact copies (a chunk that
was shipped twice), so (file, line_no) identifies a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

LINE_KEY = ["file", "line_no"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table (Parquet, one file or a folder of them) with the
    declared three-column schema.  Nothing is cached: every call sees the files
    that are there by then."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def strip_cr(col: Column) -> Column:
    """Remove one trailing carriage return (and only one)."""
    return F.when(col.endswith(F.lit("\r")), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def with_value(lines: DataFrame) -> DataFrame:
    """(file, line_no, line) -> (file, line_no, value) with one trailing CR removed.
    No deduplication: callers dedupe after narrowing to the columns they need."""
    return lines.select("file", "line_no", strip_cr(F.col("line")).alias("value"))


def dedupe_lines(df: DataFrame) -> DataFrame:
    """One row per (file, line_no).

    Rows sharing (file, line_no) are exact copies, and every column here is a
    deterministic function of the line, so distinct rows of the projected
    columns are exactly one per line key.  Copies are rare, so rows are dealt by
    that key before they are compared: comparing them in the reading tasks too
    would hold whole input splits in memory and remove next to nothing.  The key
    spreads evenly however skewed the content is.  Callers project to the columns
    they need first, so the shuffle carries only those."""
    return df.repartition(*LINE_KEY).distinct()


def nonempty_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line once: the text scan that all log jobs start from."""
    return dedupe_lines(with_value(lines).where(F.length("value") > 0))
