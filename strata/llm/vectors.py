"""Vectors of whole numbers: which rows can be used, and their matrices inside Arrow tasks.

Embeddings are put on a grid of whole numbers first, so that equal vectors can be
told exactly and sums and products don't depend on their order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    infinite = [F.lit(float("inf")), F.lit(float("-inf"))]
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | x.cast("double").isin(infinite))
    return F.coalesce(~bad, F.lit(False))


def on_grid(vector: str, scale: int, shift: int = 0) -> Column:
    """Entries as whole numbers: floor(scale * x) + shift, x taken as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))) + F.lit(shift).cast("long"))


def matrix(column: pa.Array | pa.ChunkedArray, dims: int, kind: type = np.int64) -> np.ndarray:
    """One row per vector of a list column; missing trailing entries are 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if len(sizes) and (sizes == dims).all():
        return values.reshape(-1, dims).astype(kind)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), dims), kind)
    out[row, np.arange(len(values)) - (np.cumsum(sizes) - sizes)[row]] = values
    return out
