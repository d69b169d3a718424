"""Matrix and word-pair hand cases and properties."""

import math

from pyspark.sql import functions as F
from strata.operators import text as T
from strata.operators.joins import hot_keys, skew_aware_join


def _m(spark, cells):
    return spark.createDataFrame(cells, "i bigint, j bigint, v bigint")


def test_skew_aware_join_equals_plain_join(spark):
    """With a key that is hot on the left, on the right, or on both sides."""
    few = [("a", 1), ("b", 2), (None, 3)]
    many = few + [("hot", n) for n in range(300)]
    for left, right in ((many, few + [("hot", 7)]), (few + [("hot", 7)], many), (many, many)):
        a, b = spark.createDataFrame(left, "k string, x bigint"), spark.createDataFrame(right, "k string, y bigint")
        got = sorted(skew_aware_join(a, b, "k", hot_share=0.1, least_pairs=10).select("k", "x", "y").collect())
        assert got == sorted(a.join(b, "k").select("k", "x", "y").collect()) and len(got) >= 302
        (grid,) = hot_keys(a, b, "k", hot_share=0.1, least_pairs=10).collect()
        assert grid.k == "hot" and grid._rows * grid._columns >= 10


def test_texts_are_split_once(spark):
    """However often its pairs refer to the tokens, a text passes the tokenizer once."""
    df = spark.createDataFrame([("a b c",)], "s string")
    for mode in ("adjacent", "anchored"):
        assert T.pair_counts(df, "s", mode)._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_pair_modes(spark):
    # Made-up sentences for the test.
    df = spark.createDataFrame([("The cat, the CAT!",), ("Café au lait",), ("Solo",), ("?!",)], "s string")
    anchored = {r.pair: r.n for r in T.pair_counts(df, "s", "anchored").collect()}
    adjacent = {r.pair: r.n for r in T.pair_counts(df, "s", "adjacent").collect()}
    assert anchored == {"the cat": 2, "the the": 1, "caf au": 1, "caf lait": 1}
    assert adjacent == {"the cat": 2, "cat the": 1, "caf au": 1, "au lait": 1}
    assert sum(anchored.values()) == sum(adjacent.values())
