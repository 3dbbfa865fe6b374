"""Partitioning for iterative training, and array conversion between Arrow and NumPy."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUES_PER_SHARD = 1_500_000


def shard_count(
    n_rows: int, n_columns: int, values_per_shard: int = VALUES_PER_SHARD
) -> int:
    """Return the number of shards needed for ``n_rows`` by ``n_columns`` values, independent of the cluster size."""
    return max(1, math.ceil(n_rows * n_columns / values_per_shard))


def repartition_by_id(df: DataFrame, keys: Sequence[str], n_shards: int) -> DataFrame:
    """Hash-partition and sort rows by their unique ``keys``, so that seeded fits do not depend on the file layout."""
    return df.repartitionById(
        n_shards, F.pmod(F.xxhash64(*keys), n_shards).cast("int")
    ).sortWithinPartitions(*keys)


def as_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix, dropping null rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n_valid = len(column) - column.null_count
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(n_valid, len(values) // max(n_valid, 1))


def as_array_column(
    matrix: np.ndarray, is_valid: pa.BooleanArray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow list column, inverting :func:`as_matrix`. ``is_valid`` marks the non-null rows."""
    mask = (
        np.ones(len(matrix), bool)
        if is_valid is None
        else is_valid.to_numpy(zero_copy_only=False)
    )
    offsets = np.append(0, np.cumsum(mask) * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~mask))
