"""Window functions for rolling time series statistics.

Every function takes ``window``, a window spec partitioned by the series key and ordered by
time. Frames are row-based, so aggregate to one row per day or hour first. This also bounds
partition size by the time range, regardless of how many raw rows a key has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, as_column

TRADING_DAYS_PER_YEAR = 252


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the whole partition. It reuses the same sort as the rolling frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rolling(
    agg_func: Callable[[ColumnLike], Column],
    value: ColumnLike,
    window: WindowSpec,
    size: int,
    *,
    centered: bool = False,
) -> Column:
    """Compute a rolling aggregate over ``size`` rows. Returns null unless the frame has ``size`` non-null values.

    By default the frame ends at the current row. A centred frame of even size has one more row
    before the current row than after it.
    """
    n_following = (size - 1) // 2 if centered else 0
    frame = window.rowsBetween(n_following + 1 - size, n_following)
    return F.when(F.count(value).over(frame) == size, agg_func(value).over(frame))


def difference(value: ColumnLike, window: WindowSpec) -> Column:
    """Return the difference from the previous row, or null for the first row."""
    return as_column(value) - F.lag(value).over(window)


def relative_change(value: ColumnLike, window: WindowSpec) -> Column:
    """Return the fractional change from the previous row, or null for the first row or after a zero."""
    return F.try_divide(value, F.lag(value).over(window)) - 1


def rebase(value: ColumnLike, window: WindowSpec, base: float = 100.0) -> Column:
    """Scale the series so that its first value equals ``base``."""
    return F.try_divide(value, F.first(value).over(unbounded_window(window))) * base


def annualised_volatility(returns: ColumnLike, window: WindowSpec, size: int) -> Column:
    """Return the annualised sample standard deviation of the last ``size`` daily returns, as a percentage."""
    return rolling(F.stddev_samp, returns, window, size) * (
        TRADING_DAYS_PER_YEAR**0.5 * 100
    )


def weighted_average_forecast(
    value: ColumnLike, window: WindowSpec, size: int = 5
) -> Column:
    """Return the moving average of the previous ``size`` values, weighted from 1 (oldest) to ``size`` (latest)."""
    terms = [
        F.lag(value, size + 1 - weight).over(window) * weight
        for weight in range(1, size + 1)
    ]
    return sum(terms[1:], terms[0]) / (size * (size + 1) // 2)


def previous_values(value: ColumnLike, window: WindowSpec, size: int) -> Column:
    """Collect up to ``size`` values preceding the current row, oldest first."""
    return F.collect_list(value).over(window.rowsBetween(-size, -1))
