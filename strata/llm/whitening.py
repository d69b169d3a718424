"""Whitening of embeddings: projection on principal components, scaled to unit variance.

Equal vectors are grouped first, and the mean and covariance are fitted to the
distinct vectors, each weighing one or as many as it has rows.  A distinct vector is
whitened once, and the result is joined back to its rows.

Vectors hold whole numbers.  They are centred on the rounded mean before they are
multiplied; what the rounding leaves is taken off by its own exact sum.  So all sums
are whole numbers, and exact in any order while they stay below 2**53.

Defined cases: rows whose vector is null take no part; null and repeated ids stay as
they are.  Shorter vectors are filled up with zeros.  Components without variance are
left out, so equal vectors alone give no rows.  ``deviation`` is null beyond 64 bits.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.llm.vectors import matrix, on_grid, usable
from strata.operators.joins import skew_aware_join
from strata.sources.tables import keep

COMPONENTS = 16
#: Variance, relative to the largest, below which a component counts as constant.
LEAST_VARIANCE = 1e-12
#: A vector's rows are split among tasks in pieces of this share of all rows, or of so many rows.
PIECE_SHARE, LEAST_PIECE = 0.001, 50_000


def _total(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int], kind: str) -> np.ndarray:
    """Sum over all batches of the matrices that ``part`` makes of them; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int64)), pa.array(total.ravel())], ["cell", "value"])

    cells = df.mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(shape[0] * shape[1], np.int64 if kind == "bigint" else np.float64)
    for cell in cells:
        out[cell["cell"]] = cell["value"]
    return out.reshape(shape)


def _deviations(y: np.ndarray) -> pa.Array:
    """Sum of squares of each row; null where it needs more than 64 bits."""
    if len(y) and float(np.abs(y).max()) ** 2 * y.shape[1] >= 2**63:
        sums = (y.astype(object) ** 2).sum(1)
        return pa.array([int(x) if x < 2**63 else None for x in sums], pa.int64())
    return pa.array((y * y).sum(1))


def whiten(rows: DataFrame, components: int = COMPONENTS, by_count: bool = False) -> DataFrame:
    """One row per row of rows (id, vector array<bigint>) and component: id, component, n, deviation,
    whitened, explained, identity_error.

    n is the weight of all distinct vectors, ``explained`` the component's share of the variance,
    ``deviation`` the squared distance from the mean times n squared, and ``identity_error`` how far
    the covariance of the whitened vectors is from the identity at most."""
    rows = rows.where("vector IS NOT NULL").select("id", "vector")
    counts = keep(rows.groupBy("vector").agg(F.count(F.lit(1)).alias("count")), "distinct-vectors")
    fit = counts.withColumn("weight", F.col("count") if by_count else F.lit(1).cast("bigint"))
    n, all_rows, dims = fit.agg(*[F.coalesce(F.expr(e), F.lit(0)) for e in ("sum(weight)", "sum(count)", "max(size(vector))")]).first()
    fit = fit.select("vector", "weight")

    def weighted(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return matrix(batch.column(0), dims), batch.column(1).to_numpy()[:, None]

    def add(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = weighted(batch)
        return (x * weight).sum(0)

    sums = _total(fit, add, (1, dims), "bigint")[0]
    centre = sums // max(n, 1)
    rest = sums - n * centre

    def multiply(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = weighted(batch)
        centred = (x - centre).astype(np.float64)
        return (centred * weight).T @ centred

    covariance = (_total(fit, multiply, (dims, dims), "double") - np.outer(rest, rest / max(n, 1))) / max(n, 1)
    variance, axes = np.linalg.eigh(covariance) if dims else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > LEAST_VARIANCE * max(variance.max(initial=0), LEAST_VARIANCE)]
    explained, scaled = variance[order] / np.trace(covariance), axes[:, order] / np.sqrt(variance[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = (matrix(batch.column(0), dims) - centre) * n - rest
            projected = (y / n) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(0, projected.size + 1, max(len(order), 1), dtype=np.int32)[: len(batch) + 1], projected.ravel())
            yield pa.record_batch([batch.column(0), batch.column(1), _deviations(y), lists], ["vector", "weight", "deviation", "whitened"])

    schema = "id " + rows.schema["id"].dataType.simpleString() + ", component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not len(order):
        return rows.sparkSession.createDataFrame([], schema)
    done = keep(fit.mapInArrow(project, "vector array<bigint>, weight bigint, deviation bigint, whitened array<double>"), "whitened-vectors")
    k = len(order)

    def check(batch: pa.RecordBatch) -> np.ndarray:
        white = np.column_stack([matrix(batch.column(0), k, np.float64), np.ones(len(batch))])
        return (white * batch.column(1).to_numpy()[:, None]).T @ white

    moments = _total(done.select("whitened", "weight"), check, (k + 1, k + 1), "double") / n
    error = float(np.abs(moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k]) - np.eye(k)).max())

    piece = max(PIECE_SHARE * all_rows, LEAST_PIECE)
    hot = counts.where(F.col("count") > piece).select("vector", F.ceil(F.col("count") / piece).alias("_rows"), F.lit(1).cast("bigint").alias("_columns"))
    back = skew_aware_join(rows, done.drop("weight"), "vector", hot=hot)
    shares = F.array(*[F.lit(float(x)) for x in explained])
    return back.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened embeddings, on a grid of 64 steps a unit."""
    table = read(spark, data_dir, "embeddings").where(usable("embedding"))
    rows = table.select(F.col("vec_id").alias("id"), on_grid("embedding", 64, 1_000_000).alias("vector"))
    return whiten(rows).withColumnRenamed("id", "vec_id")
