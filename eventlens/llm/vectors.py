"""Vectors of numbers as matrices of integers, so that scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integer components are held within this, so that sums of their products fit into a long.
LIMIT = 1 << 26


def is_finite(vector: str) -> Column:
    """Whether a column's vector is there and holds only finite numbers."""
    infinite = F.lit(float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))


def longest(vectors: DataFrame, vector: str) -> int:
    """The number of components of the longest vector."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def integer_rows(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, a row of ``size`` integers per vector; shorter vectors end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    numbers = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    out = np.zeros((len(vectors), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = np.clip(numbers, -LIMIT, LIMIT).astype(np.int64)
    return out
