"""Column expressions for pixel arrays, vectors and class encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, as_column

INFINITY = float("inf")


def _has_size_and_no_nulls(values: ColumnLike, size: int, sentinel: float) -> Column:
    """Check the array's size and detect nulls: ``array_contains`` returns null if it finds a null but no match."""
    return (F.array_size(values) == size) & ~F.array_contains(values, sentinel)


def is_valid_image(pixels: ColumnLike, size: int, max_value: int = 255) -> Column:
    """Check that there are exactly ``size`` pixels, all between 0 and ``max_value``. Never returns null."""
    in_range = (F.array_min(pixels) >= 0) & (F.array_max(pixels) <= max_value)
    return (_has_size_and_no_nulls(pixels, size, -1) & in_range).eqNullSafe(True)


def is_valid_vector(values: ColumnLike, size: int) -> Column:
    """Check that there are exactly ``size`` values, all finite. Never returns null."""
    in_range = (F.array_min(values) > -INFINITY) & (F.array_max(values) < INFINITY)
    return (_has_size_and_no_nulls(values, size, INFINITY) & in_range).eqNullSafe(True)


def one_hot(index: ColumnLike, size: int) -> Column:
    """One-hot encode a zero-based ``index`` as ``size`` integers. Returns null if the index is out of range."""
    index = as_column(index)
    zeros = F.array_repeat(F.lit(0), size - 1)
    return F.when(
        index.between(0, size - 1), F.array_insert(zeros, index + 1, F.lit(1))
    )


def argmax(values: ColumnLike) -> Column:
    """Return the zero-based index of the largest value, taking the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def most_likely_class(
    probabilities: ColumnLike, classes: Sequence[str | int]
) -> Column:
    """Return the class with the highest probability, taking the first on ties."""
    return F.get(F.lit(list(classes)), argmax(probabilities))


def probability_of(
    label: ColumnLike, probabilities: ColumnLike, classes: Sequence[str | int]
) -> Column:
    """Return the probability assigned to ``label``, or null if it is not in ``classes``."""
    position = F.array_position(F.lit(list(classes)), as_column(label)).cast("int")
    return F.get(probabilities, position - 1)


def total(values: ColumnLike) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the dot product of two arrays of equal length."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def tile(values: ColumnLike, input_size: int, output_size: int) -> Column:
    """Repeat an array of ``input_size`` elements and truncate the result to ``output_size``."""
    return F.slice(
        F.flatten(F.array_repeat(values, -(-output_size // input_size))), 1, output_size
    )
