"""Shared helpers for embedding operators: vector validation and Arrow/NumPy conversion."""

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_bounded(vector: Column, limit: float = sys.float_info.max) -> Column:
    """Check that a vector is non-empty with no null, NaN or out-of-range elements. Never null."""
    # Spark orders NaN above every number, so the array_max check also rejects NaN.
    in_range = (F.array_min(vector) >= -limit) & (F.array_max(vector) <= limit)
    return F.coalesce(
        in_range & (F.size(F.array_compact(vector)) == F.size(vector)), F.lit(False)
    )


def most_common_length(vectors: DataFrame, column: str) -> tuple[int, int]:
    """Return the most common vector length and its row count. Ties go to the greater length."""
    length_counts = vectors.groupBy(F.size(column).alias("length")).count()
    return tuple(
        length_counts.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a NumPy matrix, skipping null lists."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def as_lists(
    values: np.ndarray, lengths: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.Array:
    """Split a flat array into consecutive Arrow lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, values, mask=mask)
