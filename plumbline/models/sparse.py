"""An in-memory sparse matrix for use within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Entries multiplied per block; they and the dense rows they index should fit in the CPU cache.
ENTRIES_PER_STEP = 2_048


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix: the entry count of each row, and column indices and values in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, columns: pa.Array, values: pa.Array) -> SparseRows:
        """Build a matrix from parallel Arrow list arrays of column indices and values."""
        return cls(
            np.asarray(columns.value_lengths()),
            np.asarray(columns.flatten()),
            np.asarray(values.flatten()),
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def transposed(self, n_columns: int) -> SparseRows:
        """Return the transpose, given the number of columns in this matrix."""
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(
            np.bincount(self.columns, minlength=n_columns),
            self.rows[order],
            self.values[order],
        )

    def with_columns(self, indices: np.ndarray) -> SparseRows:
        """Select the columns at ``indices``, which must be in ascending order, and reindex them from 0."""
        mask = np.isin(self.columns, indices)
        lengths = np.bincount(self.rows[mask], minlength=len(self.lengths))
        return SparseRows(
            lengths, np.searchsorted(indices, self.columns[mask]), self.values[mask]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Rows with the same entry count are batched into blocks of bounded size."""
        product = np.zeros((len(self.lengths), dense.shape[1]))
        offsets = np.cumsum(self.lengths) - self.lengths
        for length in np.unique(self.lengths[self.lengths > 0]):
            row_indices = np.flatnonzero(self.lengths == length)
            block_size = max(ENTRIES_PER_STEP // length, 1)
            for rows in np.split(
                row_indices, range(block_size, len(row_indices), block_size)
            ):
                entries = offsets[rows, None] + np.arange(length)
                product[rows] = (
                    self.values[entries][:, None] @ dense[self.columns[entries]]
                )[:, 0]
        return product
