"""Equi-joins that survive hot keys.

A key that is frequent on both sides forms a quadratic number of pairs, all in
one task of a plain join.  ``skew_aware_join`` counts the pairs of every key
before joining (map-side combined, so a hot key costs one row per task), and cuts
the work of hot keys into a grid: each row of the left side goes to one row of
the grid, each row of the right side to one column, and every cell of the grid is
joined on its own.  The grid follows the key's pairs and the ratio of its sides,
so that few rows are copied.  At most 1 / hot_share keys can each hold hot_share
of all pairs, which bounds the broadcast list of hot keys at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001
#: Pairs that one task forms without trouble; keys with fewer are never split.
LEAST_PAIRS = 1_000_000


def hot_keys(left: DataFrame, right: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE, least_pairs: int = LEAST_PAIRS) -> DataFrame:
    """(key, _rows, _columns): the grid of each key that forms more than hot_share of all pairs."""

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(name))

    pairs = count(left, "_l").join(count(right, "_r"), key).withColumn("_pairs", F.col("_l") * F.col("_r"))
    piece = F.greatest(F.lit(hot_share) * pairs.agg(F.sum("_pairs")).scalar(), F.lit(float(least_pairs)))
    hot = pairs.withColumn("_pieces", F.ceil(F.col("_pairs") / piece)).where("_pieces > 1")
    rows = F.greatest(F.lit(1), F.least("_pieces", F.round(F.sqrt(F.col("_pieces") * F.col("_l") / F.col("_r"))).cast("long")))
    return hot.withColumn("_rows", rows).select(key, "_rows", F.ceil(F.col("_pieces") / F.col("_rows")).alias("_columns"))


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_share: float = DEFAULT_HOT_SHARE,
    least_pairs: int = LEAST_PAIRS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join of left and right on ``key`` (nulls never match), with hot keys
    of either side split.  The result has both sides' columns, with ``key`` once.

    hot: result of ``hot_keys``, where the keys can be counted on simpler tables
    than left and right."""
    hot = F.broadcast(hot_keys(left, right, key, hot_share, least_pairs) if hot is None else hot)

    def dealt(df: DataFrame, own: str, own_size: str, other: str, other_size: str) -> DataFrame:
        place: Column = F.pmod(F.xxhash64(*df.columns), F.col(own_size))
        every = F.sequence(F.lit(0).cast("long"), F.col(other_size) - 1)
        return (
            df.where(F.col(key).isNotNull()).join(hot, key, "left")
            .withColumn(own, F.coalesce(place, F.lit(0)))
            .withColumn(other, F.explode(F.coalesce(every, F.array(F.lit(0).cast("long")))))
            .drop("_rows", "_columns")
        )

    grid = dealt(left, "_row", "_rows", "_column", "_columns").join(dealt(right, "_column", "_columns", "_row", "_rows"), [key, "_row", "_column"])
    return grid.drop("_row", "_column")
