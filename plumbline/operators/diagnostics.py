"""Diagnostics for gap-free daily time series: autocorrelation, stationarity and seasonal decomposition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.arrays import total
from plumbline.functions.columns import quoted
from plumbline.models.autoregression import (
    dickey_fuller,
    dickey_fuller_p_value,
    partial_autocorrelation,
)
from plumbline.operators.per_series import with_fit
from plumbline.operators.series import UNBOUNDED_FRAME, build_over_clause
from plumbline.runtime import deal_by

# The statistics are undefined for a constant series.
IS_NON_CONSTANT_SQL = "array_max(values) - array_min(values) > 1e-6"
# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.959964
MIN_ADF_OBSERVATIONS = 30
SIGNIFICANCE = 0.05
# MacKinnon's (2010) critical values by significance level (%), as polynomial coefficients in 1 / n_obs.
CRITICAL_VALUES = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.04),
    10: (-2.56677, -1.5384, -2.809),
}


def with_differenced_variant(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two rows per packed series: ``variant`` 'raw' for its values and 'diff' for its first differences."""
    diff_sql = "zip_with(slice(values, 2, size(values)), slice(values, 1, size(values) - 1), (a, b) -> a - b)"
    return packed_df.select(
        *keys,
        F.expr(f"stack(2, 'raw', values, 'diff', {diff_sql}) AS (variant, values)"),
    )


def compute_autocorrelation(
    packed_df: DataFrame, keys: Sequence[str], max_lag: int = 40
) -> DataFrame:
    """Compute ``acf`` and ``pacf`` with 95% confidence bands per packed series and ``lag``, up to half its length.

    The ``acf`` band uses Bartlett's formula, so it widens with the autocorrelation at smaller lags.
    """
    non_constant_df = packed_df.filter(IS_NON_CONSTANT_SQL).select(
        *keys,
        "values",
        F.size("values").alias("_n"),
        (total("values") / F.size("values")).alias("_mean"),
    )
    lag_products = (
        non_constant_df.selectExpr(
            "*", f"explode(sequence(0, int(least({max_lag}, _n div 2)))) AS lag"
        )
        .selectExpr("*", "explode(sequence(lag, _n - 1)) AS _at")
        .groupBy(*keys, "_n", "lag")
        .agg(
            F.expr(
                "sum((values[_at] - _mean) * (values[_at - lag] - _mean)) AS product"
            )
        )
    )
    acf_df = (
        lag_products.groupBy(*keys, "_n")
        .agg(F.expr("sort_array(collect_list(struct(lag, product))).product AS _sums"))
        .withColumn(
            "_acf",
            F.expr(
                "transform(slice(_sums, 2, size(_sums)), product -> product / _sums[0])"
            ),
        )
    )
    preceding_sum_squares = (
        "aggregate(slice(_acf, 1, pos), 0D, (so_far, r) -> so_far + r * r)"
    )
    return (
        with_fit(
            acf_df,
            lambda acf: (partial_autocorrelation(acf),),
            "_pacf array<double>",
            "_acf",
        )
        .selectExpr("*", "posexplode(_acf) AS (pos, acf)")
        .selectExpr(
            *map(quoted, keys),
            "pos + 1 AS lag",
            "acf",
            "_pacf[pos] AS pacf",
            f"{Z_95}D * sqrt((1 + 2 * {preceding_sum_squares}) / _n) AS acf_band",
            f"{Z_95}D / sqrt(_n) AS pacf_band",
        )
    )


def run_adf_test(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller test, with an intercept, on each sufficiently long, non-constant packed series.

    All results are null if the regression is singular or a perfect fit, e.g. for a straight line.
    """

    def compute_adf(values: np.ndarray) -> tuple:
        result = dickey_fuller(values)
        return (
            (*result, dickey_fuller_p_value(result[1]))
            if result
            else (None, None, None)
        )

    eligible_df = packed_df.filter(
        f"size(values) >= {MIN_ADF_OBSERVATIONS} AND {IS_NON_CONSTANT_SQL}"
    )
    critical_value_exprs = {
        level: " + ".join(
            f"{coef}D / pow(n_obs, {power})" for power, coef in enumerate(coefficients)
        )
        for level, coefficients in CRITICAL_VALUES.items()
    }
    return (
        with_fit(
            eligible_df,
            compute_adf,
            "n_lags int, statistic double, p_value double",
            "values",
        )
        .withColumn("n_obs", F.expr("size(values) - n_lags - 1"))
        .selectExpr(
            *map(quoted, keys),
            "n_lags",
            "n_obs",
            "bround(statistic, 4) AS statistic",
            "bround(p_value, 4) AS p_value",
            *(
                f"bround({sql}, 4) AS critical_{level}"
                for level, sql in critical_value_exprs.items()
            ),
            f"p_value < {SIGNIFICANCE}D AS stationary",
        )
    )


def decompose_series(
    series_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    period: int = 7,
) -> DataFrame:
    """Decompose each series spanning at least two periods into ``trend + seasonal + residual``.

    The trend is a centred moving average over one period. At both ends, where that is undefined, it
    is extrapolated from a least-squares fit to one period of neighbouring averages. The fit at the
    end of the series excludes the last average.
    """
    quoted_value = quoted(value_col)
    half_period = period // 2
    full_window = build_over_clause(keys, date_col, UNBOUNDED_FRAME)

    def build_moving_avg_sql(preceding: int, following: int) -> str:
        return f"avg({quoted_value}) {build_over_clause(keys, date_col, f'ROWS BETWEEN {preceding} PRECEDING AND {following} FOLLOWING')}"

    def build_extrapolation_sql(offset_col: str, start_offset: int) -> str:
        regr_args = f"IF({offset_col} BETWEEN {start_offset} AND {start_offset + period - 1}, _mean, NULL), {offset_col}"
        return f"regr_intercept({regr_args}) {full_window} + regr_slope({regr_args}) {full_window} * {offset_col}"

    centred_avg_sql = (
        build_moving_avg_sql(half_period, half_period)
        if period % 2
        else f"({build_moving_avg_sql(half_period, half_period - 1)} + {build_moving_avg_sql(half_period - 1, half_period)}) / 2"
    )
    trend_sql = (
        f"CASE WHEN _from_start < {half_period} THEN {build_extrapolation_sql('_from_start', half_period)}"
        f" WHEN _from_end < {half_period} THEN {build_extrapolation_sql('_from_end', half_period + 1)} ELSE _mean END"
    )
    phase_window = f"OVER (PARTITION BY {', '.join([*map(quoted, keys), f'_from_start % {period}'])})"
    return (
        deal_by(series_df, keys)
        .selectExpr(
            *map(quoted, (*keys, date_col, value_col)),
            f"row_number() {build_over_clause(keys, date_col)} - 1 AS _from_start",
            f"count(*) {full_window} - row_number() {build_over_clause(keys, date_col)} AS _from_end",
            f"{centred_avg_sql} AS _partial_mean",
        )
        .filter(f"_from_start + _from_end + 1 >= {2 * period}")
        .selectExpr(
            "*",
            f"IF(least(_from_start, _from_end) >= {half_period}, _partial_mean, NULL) AS _mean",
        )
        .selectExpr("*", f"{trend_sql} AS trend")
        .selectExpr("*", f"avg({quoted_value} - trend) {phase_window} AS _typical")
        .selectExpr(
            "*",
            f"_typical - avg(IF(_from_start < {period}, _typical, NULL)) {full_window} AS seasonal",
        )
        .select(
            *keys,
            date_col,
            value_col,
            "trend",
            "seasonal",
            F.expr(f"{quoted_value} - trend - seasonal AS residual"),
        )
    )
