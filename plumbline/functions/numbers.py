"""Column expressions for missing values, safe division and exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, as_column

# Matches a decimal number with optional sign, decimal point, exponent and surrounding Unicode whitespace.
DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def is_finite(value: ColumnLike) -> Column:
    """Return false for NaN and infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse text as a finite double. Returns null for text with units, commas, words or suffixes such as ``28.5d``."""
    return finite_or_null(F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double"))


def divide_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_wide_decimal(count: ColumnLike) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products of row counts cannot overflow."""
    return as_column(count).cast("decimal(38,0)")


def floor_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two non-negative integers exactly, rounding down."""
    return F.call_function("div", as_column(numerator), as_column(denominator))


def divide_and_round(
    numerator: ColumnLike, denominator: ColumnLike, decimals: int = 0
) -> Column:
    """Divide two non-negative integers exactly, rounding half to even. Returns null on division by zero.

    Floating-point division would round some exact ties in the wrong direction. The result
    is a bigint if ``decimals`` is 0 and a double otherwise.
    """
    scaled = to_wide_decimal(numerator) * 10**decimals
    divisor = F.nullifzero(to_wide_decimal(denominator))
    quotient = floor_divide(scaled, divisor)
    twice_remainder = scaled % divisor * 2
    increment = (
        F.when(twice_remainder > divisor, 1)
        .when(twice_remainder == divisor, quotient % 2)
        .otherwise(0)
    )
    return (quotient + increment) / 10**decimals if decimals else quotient + increment


def floor_fraction(count: ColumnLike, fraction: float) -> Column:
    """Return ``floor(fraction * count)``, treating ``fraction`` as an exact decimal rather than a binary float."""
    return _floor_multiply(as_column(count), Fraction(str(fraction)))


def ceil_fraction(count: ColumnLike, fraction: float) -> Column:
    """Return ``ceil(fraction * count)``, treating ``fraction`` as an exact decimal rather than a binary float."""
    count = as_column(count)
    return count - _floor_multiply(count, 1 - Fraction(str(fraction)))


def seeded_hash(seed: int, *values: ColumnLike) -> Column:
    """Hash the seed and values to a pseudo-random bigint that is deterministic across task retries."""
    return F.xxhash64(F.lit(seed), *values)


def seeded_uniform(seed: int, *values: ColumnLike) -> Column:
    """Scale :func:`seeded_hash` to a double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *values), 11) / float(2**53)


def _floor_multiply(count: Column, ratio: Fraction) -> Column:
    """Return ``floor(count * ratio)``. Divides first to fit in a bigint, which is much faster than a wide decimal."""
    divisor = F.lit(ratio.denominator).cast("bigint")
    return floor_divide(count, divisor) * ratio.numerator + floor_divide(
        count % divisor * ratio.numerator, divisor
    )
