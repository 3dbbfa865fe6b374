"""NumPy views of Arrow columns for vectorised text processing on executors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 13
# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    filled = whole(column.cast(pa.large_binary())).fill_null(b"")
    offsets = np.frombuffer(
        filled.buffers()[1], np.int64, len(filled) + 1, 8 * filled.offset
    )
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` holds the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_row_slices(
    texts: pa.Array | pa.ChunkedArray,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[slice]:
    """Yield slices of at most ``max_rows`` rows and ``max_bytes`` of text. An oversized row gets its own slice."""
    offsets, start = byte_view(texts)[1], 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the unsigned keys, and the :func:`run_offsets` of the sorted keys."""
    index_bits = max(len(keys) - 1, 0).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys)
        return order, run_offsets(keys[order])
    # Packing the index into the low bits and sorting is several times faster than argsort.
    packed = np.sort(
        keys.astype(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & (1 << index_bits) - 1).view(np.int64), run_offsets(
        packed >> index_bits
    )


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct unsigned keys in ascending order, and the zero-based dense rank of each input key."""
    order, group_offsets = sort_and_group(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.repeat(
        np.arange(len(group_offsets) - 1, dtype=np.int32), np.diff(group_offsets)
    )
    return keys[order[group_offsets[:-1]]], ranks


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum, maximum or OR over each full sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    return values ^ values >> 31


def normalise_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points and row offsets, with each text padded by a zero on both sides.

    Characters are also mapped to zero unless their Unicode category starts with a letter in ``categories``.
    """
    padded = [f"\0{text or ''}\0" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points, minlength=1).astype(np.uint32)
    for code in np.flatnonzero(lookup):
        lookup[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in categories
            else 0
        )
    return lookup.take(code_points), sizes_to_offsets(
        np.fromiter(map(len, padded), np.int64)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and the row offsets.

    A word is a sequence of Unicode letters, marks and digits. Case and punctuation are ignored.
    """
    code_points, offsets = normalise_code_points(texts, "LMN")
    starts, _ = find_true_runs(code_points > 0)
    # Polynomial hash: weight each character by base**position, then rescale as if each word began at position zero.
    powers = np.cumprod(np.full(len(code_points), GOLDEN_RATIO_64))
    sums = (
        np.add.reduceat(code_points * powers, starts)
        if len(starts)
        else np.empty(0, np.uint64)
    )
    inv_powers = powers[len(code_points) - 1 - starts] * np.uint64(
        pow(int(GOLDEN_RATIO_64), -len(code_points), 2**64)
    )
    return mix64(sums * inv_powers), np.searchsorted(starts, offsets)
