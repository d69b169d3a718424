"""Predicting a point's label from its features, without using the point itself.

Each label is described by the number, sums and sums of squares of its points'
features: a normal distribution for every feature.  A point's own share is
subtracted from its label's sums before it is scored, which gives exactly the model
that all other points would have taught, in one pass and without a model per point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a feature's variance over all points that is added to every label's variance.
SMOOTHING = 1e-3


def learn(points: DataFrame, label: str = "site", dims: int = 6) -> DataFrame:
    """(label, n, sums, squares, floor), one row per label: points (label, features) are
    read twice.  Labels must be few enough to be held by one task."""
    x = [F.get("features", i) for i in range(dims)]
    floor = points.agg(F.array(*[F.var_pop(v) * SMOOTHING + 1e-12 for v in x]).alias("floor"))
    known = points.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"), F.array(*[F.sum(v * v) for v in x]).alias("squares")
    )
    return known.withColumn("floor", floor.scalar())


def predict(points: DataFrame, model: DataFrame, label: str = "site", learned: bool = True) -> DataFrame:
    """points with ``predicted``, the likeliest label, null if no other point has one.

    learned: whether these very points taught the model, so that each must be taken out for itself."""
    rows = model.orderBy("label").collect()

    def numbers(values: list[float]) -> Column:
        return F.array(*[F.lit(float(v)) for v in values])

    if not rows:
        return points.withColumn("predicted", F.lit(None).cast("string"))
    known = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.n).alias("n"), numbers(r.sums).alias("sums"), numbers(r.squares).alias("squares")) for r in rows])
    floor = numbers(rows[0].floor)

    def score(m: Column) -> Column:
        own = F.when(F.lit(learned) & (m["label"] == F.col(label)), 1.0).otherwise(0.0)
        n = m["n"] - own

        def feature(total: Column, i: Column) -> Column:
            x = F.get("features", i)
            mean = (F.get(m["sums"], i) - own * x) / n
            variance = F.greatest((F.get(m["squares"], i) - own * x * x) / n - mean * mean, F.lit(0.0)) + F.get(floor, i)
            return total - F.log(variance) / 2 - (x - mean) * (x - mean) / variance / 2

        likelihood = F.aggregate(F.sequence(F.lit(0), F.size("features") - 1), F.log(n), feature)
        return F.when(n > 0, F.struct(likelihood.alias("likelihood"), m["label"].alias("label")))

    return points.withColumn("predicted", F.array_max(F.transform(known, score))["label"])
