"""Validate embedding columns and convert between Arrow list arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.session import register_module_by_value

register_module_by_value(__name__)


def finite_vector(col_name: str = "embedding") -> Column:
    """Cast a vector to doubles, returning null if it is empty or has a null or non-finite entry."""
    # array_contains returns null if there is no match and the array has a null, so this check
    # rejects both NaN and null entries.
    is_complete = ~F.array_contains(col_name, F.lit(np.nan).cast("float"))
    is_bounded = (F.array_min(col_name) > -np.inf) & (F.array_max(col_name) < np.inf)
    return F.when(is_complete & is_bounded, F.col(col_name).cast("array<double>"))


def most_common_dimension(df: DataFrame) -> int:
    """Return the most common ``vector`` length (the largest on ties), or 0 if there are none."""
    length_counts = (
        df.select(F.array_size("vector").alias("length"))
        .dropna()
        .groupBy("length")
        .count()
    )
    return (
        length_counts.select(F.max(F.struct("count", "length"))["length"]).first()[0]
        or 0
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
