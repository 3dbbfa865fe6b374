"""Sales and revenue forecasts, evaluated on a holdout period at the end of each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.arrays import total
from plumbline.functions.windows import weighted_average_forecast, unbounded_window
from plumbline.models.arima import Arima
from plumbline.models.trend_season import TrendSeasonalityModel
from plumbline.operators.diagnostics import (
    compute_autocorrelation,
    decompose_series,
    run_adf_test,
)
from plumbline.operators.evaluation import forecast_error_aggregates, rank_models
from plumbline.operators.forecasting import (
    HOLDOUT_DAYS,
    MAPE_ACTUAL_THRESHOLD,
    FORECAST_HORIZON_DAYS,
    Forecaster,
    compare_models,
    compute_holdout_errors,
    fit_holdout_models,
    explode_holdout_forecasts,
    forecast_with_best_model,
)
from plumbline.operators.series import clean_daily_series
from plumbline.plans.sales.series import (
    DATE,
    STORE,
    VARIANT,
    load_daily_series,
    pack_sales_series,
    sales_fill_report,
    build_sales_variants,
)
from plumbline.runtime import materialize
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import ORDERS
from plumbline.sources.tables import read_table

ARIMA_ORDERS = "(2,1,2)"
SEASONAL_ORDERS = "(1,1,1)(1,1,1)7"
STOCK_MODELS = (
    f"sarima={SEASONAL_ORDERS}",
    "airline=(0,1,1)(0,1,1)7",
    "last_week=(0,0,0)(0,1,0)7",
)


def order_revenue_backtest(
    spark: SparkSession, source: str, *, days: int = 5, holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Backtest a weighted moving average forecast of daily revenue for each order priority."""
    orders = (
        read_table(spark, source, ORDERS)
        .toDF("priority", "day", "revenue")
        .filter("priority IS NOT NULL")
    )
    window = Window.partitionBy("priority").orderBy("day")
    return (
        clean_daily_series(orders, ["priority"], "day", "revenue")
        .withColumns(
            {
                "forecast": weighted_average_forecast("revenue", window, days),
                "days_left": F.date_diff(
                    F.max("day").over(unbounded_window(window)), "day"
                ),
            }
        )
        .filter(f"days_left < {holdout} AND forecast IS NOT NULL")
        .groupBy("priority")
        .agg(
            F.count("*").alias("n_test"),
            *forecast_error_aggregates(
                "revenue", "forecast", mape_above=MAPE_ACTUAL_THRESHOLD
            ),
        )
    )


def sales_arima_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    orders: str = ARIMA_ORDERS,
) -> DataFrame:
    """Forecast each store's 60-day holdout with ARIMA. Also writes ``fits``."""
    return _run_holdout_forecast("arima", Arima.of(orders), spark, source, output)


def sales_sarima_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    orders: str = SEASONAL_ORDERS,
) -> DataFrame:
    """Forecast each store's 60-day holdout with seasonal ARIMA. Also writes ``fits``."""
    return _run_holdout_forecast(
        "sarima", Arima.of(orders, stable=False), spark, source, output
    )


def sales_trend_season_forecast(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Forecast each store's 60-day holdout with a piecewise trend and seasonality. Also writes ``fits``."""
    return _run_holdout_forecast(
        "trend_season", TrendSeasonalityModel(), spark, source, output
    )


def sales_outlook(
    spark: SparkSession,
    source: str,
    *,
    horizon: int = FORECAST_HORIZON_DAYS,
    arima: str = ARIMA_ORDERS,
    sarima: str = SEASONAL_ORDERS,
) -> DataFrame:
    """Forecast the next ``horizon`` days for each store, using the model that performed best on its holdout."""
    packed = materialize(pack_sales_series(load_daily_series(spark, source)))
    models = _build_candidate_models(arima, sarima)
    return forecast_with_best_model(
        packed,
        compare_models(fit_holdout_models(packed, models), STORE),
        STORE,
        DATE,
        models,
        horizon,
    )


def sales_forecast_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    holdout: int = HOLDOUT_DAYS,
    arima: str = ARIMA_ORDERS,
    sarima: str = SEASONAL_ORDERS,
) -> DataFrame:
    """Clean raw sales records, fit three forecasting models per store and rank them by holdout error.

    Writes ``fill_report``, ``stationarity``, ``decomposition``, ``autocorrelation``, ``fits``,
    ``forecasts`` and ``model_comparison``. Returns ``model_comparison``.
    """
    series = materialize(load_daily_series(spark, source))
    packed = materialize(pack_sales_series(series))
    fits = materialize(
        fit_holdout_models(packed, _build_candidate_models(arima, sarima), holdout)
    )
    return Outputs(spark, output).write(
        fill_report=lambda: sales_fill_report(spark, source),
        stationarity=lambda: run_adf_test(build_sales_variants(packed), VARIANT),
        decomposition=lambda: decompose_series(series, STORE, DATE, "sales"),
        autocorrelation=lambda: compute_autocorrelation(
            build_sales_variants(packed), VARIANT
        ),
        fits=_build_fit_report(fits),
        forecasts=explode_holdout_forecasts(fits, STORE, DATE),
        model_comparison=compare_models(fits, STORE),
    )["model_comparison"]


def sales_safety_stock_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    models: Sequence[str] = STOCK_MODELS,
) -> DataFrame:
    """Compute each store's safety stock from the holdout error of ARIMA models specified as ``name=orders``.

    Safety stock is mean holdout sales times MAPE / 100. ``is_chosen`` flags the model with the lowest
    MAPE, with ties broken by name. Stores with too little history to fit are omitted.

    Writes ``fits``, ``forecasts`` and ``safety_stock``. Returns ``safety_stock``.
    """
    models_by_name = {
        name: Arima.of(orders)
        for name, _, orders in (spec.partition("=") for spec in models)
    }
    fits = materialize(
        fit_holdout_models(
            pack_sales_series(load_daily_series(spark, source)), models_by_name
        )
    )
    fitted = fits.filter("status != 'too_short'").withColumn(
        "mean_sales", total("actuals") / F.size("actuals")
    )
    ranked = rank_models(
        compute_holdout_errors(fitted, [*STORE, "mean_sales"]),
        STORE,
        F.asc_nulls_last("mape"),
        "model",
    )
    safety_stock = ranked.selectExpr(
        *(*STORE, "model", "mape", "mean_sales"),
        "mean_sales * mape / 100 AS safety_stock",
        "rank = 1 AND mape IS NOT NULL AS is_chosen",
    )
    reports = {
        "fits": _build_fit_report(fits),
        "forecasts": explode_holdout_forecasts(fits, STORE, DATE),
    }
    return Outputs(spark, output).write(**reports, safety_stock=safety_stock)[
        "safety_stock"
    ]


def _build_candidate_models(arima: str, sarima: str) -> dict[str, Forecaster]:
    return {
        "arima": Arima.of(arima),
        "sarima": Arima.of(sarima, stable=False),
        "trend_season": TrendSeasonalityModel(),
    }


def _run_holdout_forecast(
    name: str, model: Forecaster, spark: SparkSession, source: str, output: str | None
) -> DataFrame:
    fits = materialize(
        fit_holdout_models(
            pack_sales_series(load_daily_series(spark, source)), {name: model}
        )
    )
    Outputs(spark, output).write(fits=_build_fit_report(fits))
    return explode_holdout_forecasts(fits, STORE, DATE).drop("model")


def _build_fit_report(fits: DataFrame) -> DataFrame:
    return fits.select(*STORE, "model", "n_train", "status", "parameters")
