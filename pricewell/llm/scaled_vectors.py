"""Embeddings as whole numbers, so that scores and sums over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def scaled(vector: Column) -> Column:
    """floor(256 * x) of every component, as an array of longs; null if a component is null or not finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * SCALE)))


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """A column of arrays of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
