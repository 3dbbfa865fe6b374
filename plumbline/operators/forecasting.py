"""Holdout evaluation, model comparison and forecasting for many daily time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, quoted
from plumbline.operators.evaluation import forecast_error_aggregates, rank_models
from plumbline.operators.groups import join_groups
from plumbline.operators.per_series import with_fit

HOLDOUT_DAYS = 60
FORECAST_HORIZON_DAYS = 30
MIN_HISTORY_DAYS = 28
# Days with sales at or below this value are excluded from MAPE because they would dominate it.
MAPE_ACTUAL_THRESHOLD = 1.0


class Forecaster(Protocol):
    """A forecasting model for a single time series."""

    def forecast(
        self, history: np.ndarray, horizon: int
    ) -> tuple[dict[str, float], np.ndarray]:
        """Fit the history; return the parameters by name and the next ``horizon`` values."""


def fit_holdout_models(
    packed: DataFrame, models: Mapping[str, Forecaster], holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Fit each model on all but the last ``holdout`` days of each packed series, and forecast those days.

    Returns one row per series and ``model``, with ``n_train``, ``status``, ``parameters`` and the
    arrays ``actuals`` and ``forecasts``. The status is 'ok', 'too_short' or 'failed'; a failed
    fit does not fail the job.
    """
    split_df = (
        packed.withColumn(
            "n_train", F.expr(f"bigint(greatest(size(values) - {holdout}, 0))")
        )
        .withColumn("actuals", F.expr(f"slice(values, int(n_train) + 1, {holdout})"))
        .withColumn("model", F.explode(F.lit(list(models))))
    )
    return _fit(
        split_df, models, F.expr("slice(values, 1, int(n_train))"), holdout
    ).drop("values")


def explode_holdout_forecasts(
    fits: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return one row per series, model and holdout day, skipping series that were too short to fit."""
    return (
        fits.filter("status != 'too_short'")
        .selectExpr("*", "posexplode(actuals) AS (pos, actual)")
        .selectExpr(
            *map(quoted, keys),
            "model",
            f"date_sub(last_date, size(actuals) - 1 - pos) AS {quoted(date_col)}",
            "pos + 1 AS horizon",
            "actual",
            "forecasts[pos] AS forecast",
        )
    )


def compute_holdout_errors(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute unrounded ``mae``, ``rmse`` and ``mape`` per series and model over the holdout period."""
    return (
        fits.selectExpr("*", "posexplode(actuals) AS (pos, actual)")
        .groupBy(*keys, "model", "n_train", "status")
        .agg(
            *forecast_error_aggregates(
                "actual", F.expr("forecasts[pos]"), mape_above=MAPE_ACTUAL_THRESHOLD
            )
        )
    )


def compare_models(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return holdout errors rounded to 2 decimals, with each fitted model's ``rank`` by MAPE within its series."""
    errors = compute_holdout_errors(fits, keys).withColumns(
        {name: F.bround(name, 2) for name in ("mae", "rmse", "mape")}
    )
    ranked = rank_models(
        errors, keys, F.expr("struct(status != 'ok', mape IS NULL, mape)"), "model"
    )
    return ranked.withColumn("rank", F.expr("IF(status = 'ok', rank, NULL)"))


def forecast_with_best_model(
    packed: DataFrame,
    comparison: DataFrame,
    keys: Sequence[str],
    date_col: str,
    models: Mapping[str, Forecaster],
    horizon: int = FORECAST_HORIZON_DAYS,
) -> DataFrame:
    """Refit each series' best model on its full history and forecast the next ``horizon`` days.

    ``model`` and ``forecast`` are null where no model was ranked or the refit fails.
    """
    best_models = (
        comparison.filter("status != 'too_short'")
        .groupBy(*keys)
        .agg(F.expr("max(IF(rank = 1, model, NULL)) AS model"))
    )
    return (
        _fit(join_groups(packed, best_models, keys), models, "values", horizon)
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS horizon")
        .selectExpr(
            *map(quoted, keys),
            "horizon",
            f"date_add(last_date, horizon) AS {quoted(date_col)}",
            "IF(status = 'ok', model, NULL) AS model",
            "forecasts[horizon - 1] AS forecast",
        )
    )


def _fit(
    series: DataFrame,
    models: Mapping[str, Forecaster],
    history: ColumnLike,
    horizon: int,
) -> DataFrame:
    def fit_series(model_name: str | None, values: np.ndarray) -> tuple:
        if len(values) < MIN_HISTORY_DAYS:
            return "too_short", None, None
        if model_name is None:
            return "failed", None, None
        try:
            parameters, forecasts = models[model_name].forecast(values, horizon)
        except (ArithmeticError, ValueError):
            return "failed", None, None
        if not np.isfinite(forecasts).all():
            return "failed", None, None
        return "ok", parameters, np.maximum(forecasts, 0.0)

    schema = "status string, parameters map<string, double>, forecasts array<double>"
    return with_fit(series, fit_series, schema, "model", history)
