"""Tests for time series diagnostics and forecasts, using reference computations, known parameters and holdout data."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from plumbline.models.arima import Arima
from plumbline.models.autoregression import dickey_fuller_p_value
from plumbline.models.trend_season import TrendSeasonalityModel
from plumbline.plans import prices, sales
from plumbline.sources.schemas import DAILY_SALES, STOCK_PRICES
from tests.support import collect_sorted_rows, write_table

START_DATE = date(2022, 1, 1)
RNG = np.random.default_rng(3)
NOISE = RNG.normal(100, 5, 300)
WALK = 500 + RNG.normal(0, 5, 200).cumsum()
SERIES = {
    1: NOISE,
    2: WALK,
    3: np.full(100, 7.5),
    4: np.arange(90) * 0.1,
    5: NOISE[:30],
    6: np.tile([1e308, -1e308], 50),
}


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    rows = [
        (store, START_DATE + timedelta(day), x)
        for store, values in SERIES.items()
        for day, x in enumerate(values)
    ]
    return write_table(tmp_path_factory.mktemp("stores"), DAILY_SALES, rows)


def simulate_arma(ar_coefs, ma_coefs, size=4000):
    shocks = np.random.default_rng(0).normal(size=size)
    values = np.zeros(size)
    for t in range(10, size):
        values[t] = shocks[t] + sum(c * values[t - lag] for lag, c in ar_coefs.items())
        values[t] += sum(c * shocks[t - lag] for lag, c in ma_coefs.items())
    return values


def dickey_fuller_regression(values, lags, first_row):
    diffs = np.diff(values)
    rows = range(first_row, len(values) - 1)
    design = np.array([[1, values[t], *diffs[t - lags : t]] for t in rows])
    coefs, (rss,), *_ = np.linalg.lstsq(design, diffs[first_row:])
    std_error = math.sqrt(
        rss / (len(rows) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
    )
    return len(rows) * math.log(rss / len(rows)) + 2 * lags, coefs[1] / std_error


def test_autocorrelation_matches_its_definition(spark, stores):
    actual = (
        sales.sales_autocorrelation(spark, stores)
        .where("store_id < 6")
        .toPandas()
        .sort_values("lag")
    )
    groups = actual.groupby(["store_id", "variant"])
    assert set(groups.groups) == {
        (store, variant) for store in (1, 2, 5) for variant in ("raw", "diff")
    } | {(4, "raw")}
    for (store, variant), rows in groups:
        values = SERIES[store] if variant == "raw" else np.diff(SERIES[store])
        centred, lags = values - values.mean(), np.arange(min(40, len(values) // 2) + 1)
        acf = np.correlate(centred, centred, "full")[len(values) - 1 + lags] / (
            centred @ centred
        )
        toeplitz = acf[np.abs(lags[:, None] - lags)]
        assert rows.lag.tolist() == lags[1:].tolist()
        assert np.allclose(rows.acf, acf[1:])
        assert np.allclose(
            rows.pacf,
            [np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1] for k in lags[1:]],
        )
        variances = [(1 + 2 * np.sum(acf[1:k] ** 2)) / len(values) for k in lags[1:]]
        assert np.allclose(rows.acf_band, 1.959964 * np.sqrt(variances))
        assert np.allclose(rows.pacf_band, 1.959964 / math.sqrt(len(values)))


def test_adf_matches_ols_and_distinguishes_noise_from_random_walk(spark, stores):
    actual = {
        (row.store_id, row.variant): row
        for row in sales.sales_stationarity_test(spark, stores).collect()
    }
    assert [
        actual[key].stationary for key in ((1, "raw"), (2, "raw"), (2, "diff"))
    ] == [True, False, True]
    assert set(actual[4, "raw"][2:]) == {None}
    assert not {(3, "raw"), (4, "diff"), (5, "diff")} & set(actual)
    for key, values in {
        (1, "raw"): NOISE,
        (1, "diff"): np.diff(NOISE),
        (2, "raw"): WALK,
        (5, "raw"): SERIES[5],
    }.items():
        max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
        lags = int(
            np.argmin(
                [
                    dickey_fuller_regression(values, k, max_lags)[0]
                    for k in range(max_lags + 1)
                ]
            )
        )
        n = len(values) - lags - 1
        assert (actual[key].n_lags, actual[key].n_obs) == (lags, n)
        assert actual[key].statistic == pytest.approx(
            dickey_fuller_regression(values, lags, lags)[1], abs=6e-5
        )
        assert actual[key].critical_5 == round(
            -2.86154 - 2.8903 / n - 4.234 / n**2 - 40.04 / n**3, 4
        )


def test_p_values_match_significance_levels_at_critical_values():
    p_values = [
        dickey_fuller_p_value(statistic)
        for statistic in (-19, -3.43035, -2.86154, -2.56677, 3)
    ]
    assert p_values == pytest.approx([0, 0.01, 0.05, 0.1, 1], abs=5e-4)


def test_arima_recovers_known_coefficients():
    parameters, _ = Arima((2, 1, 2)).forecast(
        simulate_arma({1: 0.9, 2: -0.6}, {1: -0.4, 2: 0.3}).cumsum(), 1
    )
    assert parameters == pytest.approx(
        {"ar1": 0.9, "ar2": -0.6, "ma1": -0.4, "ma2": 0.3, "sigma2": 1}, abs=0.08
    )


def test_seasonal_arima_recovers_known_coefficients():
    diffs = simulate_arma(
        {1: 0.5, 7: 0.3, 8: -0.15}, {1: 0.2, 7: -0.7, 8: -0.14}, 7 * 600
    )
    parameters, _ = Arima((1, 1, 1), (1, 1, 1), stable=False).forecast(
        diffs.reshape(-1, 7).cumsum(0).cumsum(), 1
    )
    expected = {
        "ar1": 0.5,
        "ma1": 0.2,
        "seasonal_ar1": 0.3,
        "seasonal_ma1": -0.7,
        "sigma2": 1,
    }
    assert parameters == pytest.approx(expected, abs=0.08)


def test_arima_forecasts_follow_the_fitted_recursion():
    history = simulate_arma({1: 0.6}, {1: 0.3}, 300).cumsum()
    parameters, forecast = Arima((1, 1, 1)).forecast(history, 5)
    prev_diff = shock = 0.0
    for diff in np.diff(history):
        prev_diff, shock = (
            diff,
            diff - parameters["ar1"] * prev_diff - parameters["ma1"] * shock,
        )
    diffs = (parameters["ar1"] * prev_diff + parameters["ma1"] * shock) * parameters[
        "ar1"
    ] ** np.arange(5)
    assert np.allclose(forecast, history[-1] + diffs.cumsum())


def test_trend_seasonality_model_fits_changepoint_and_extrapolates_seasonality():
    days = np.arange(1100)
    seasonality = 30 * np.sin(2 * np.pi * days / 7) + 80 * np.cos(
        2 * np.pi * days / 365.25
    )
    signal = 500 + days - 1.5 * np.maximum(days - 500, 0) + seasonality
    parameters, forecast = TrendSeasonalityModel().forecast(
        signal[:-60] + np.random.default_rng(0).normal(0, 5, 1040), 60
    )
    assert np.allclose(forecast, signal[-60:], rtol=0.02)
    assert parameters["weekly_sin1"] == pytest.approx(30, abs=1)


def run_forecast_query(query, spark, folder, series):
    rows = [
        (store, START_DATE + timedelta(day), x)
        for store, values in series.items()
        for day, x in enumerate(values)
    ]
    return (
        query(spark, write_table(folder, DAILY_SALES, rows))
        .toPandas()
        .sort_values("horizon")
    )


def test_sarima_forecast_captures_new_weekly_peak(spark, tmp_path):
    series = np.random.default_rng(0).normal(100, 3, 480)
    series[280::7] += 200
    forecasts = run_forecast_query(
        sales.sales_sarima_forecast, spark, tmp_path, {1: series}
    )
    assert (
        np.allclose(forecasts.forecast, forecasts.actual, atol=25)
        and forecasts.forecast.max() > 280
    )


def test_arima_forecast_captures_level_shift_at_end_of_training_data(spark, tmp_path):
    series = np.random.default_rng(0).normal(100, 3, 260)
    series[197:] += 200
    assert np.allclose(
        run_forecast_query(
            sales.sales_arima_forecast, spark, tmp_path, {1: series}
        ).forecast,
        300,
        atol=25,
    )


def test_forecast_is_stable_at_one_year_history_boundary(spark, tmp_path):
    series = (
        200
        + 40 * np.sin(2 * np.pi * np.arange(426) / 365.25)
        + np.random.default_rng(0).normal(0, 5, 426)
    )
    forecasts = run_forecast_query(
        sales.sales_trend_season_forecast,
        spark,
        tmp_path,
        {365: series[1:], 366: series},
    )
    assert np.allclose(
        *(forecasts.forecast[forecasts.store_id == store] for store in (365, 366)),
        rtol=0.01,
    )


def test_forecast_job_isolates_per_store_failures(spark, stores, tmp_path):
    comparison = (
        sales.sales_forecast_job(spark, stores, str(tmp_path))
        .toPandas()
        .set_index(["store_id", "model"])
    )
    assert len(comparison) == 3 * len(SERIES)
    assert (
        comparison.loc[5].status.eq("too_short").all()
        and comparison.loc[5].n_train.eq(0).all()
    )
    assert comparison.loc[(6, "arima")].status == "failed"
    assert (
        comparison[comparison.status != "ok"][["mae", "rmse", "mape", "rank"]]
        .isna()
        .all(axis=None)
    )
    assert comparison.loc[3].sort_index()[["mape", "rank"]].to_numpy().tolist() == [
        [0, 1],
        [0, 2],
        [0, 3],
    ]

    forecasts = pd.read_parquet(tmp_path / "forecasts").query("store_id <= 2")
    mae = (
        (forecasts.actual - forecasts.forecast)
        .abs()
        .groupby([forecasts.store_id, forecasts.model])
        .mean()
    )
    assert np.allclose(mae.round(2), comparison.mae[mae.index])
    assert {
        "stationarity",
        "decomposition",
        "autocorrelation",
        "fill_report",
        "fits",
    } <= {p.name for p in tmp_path.iterdir()}

    outlook = (
        sales.sales_outlook(spark, stores)
        .where("store_id < 6")
        .toPandas()
        .sort_values("horizon")
    )
    assert set(zip(outlook.store_id, outlook.model)) == set(
        comparison.query("rank == 1 and store_id < 6").index
    )
    constant_outlook = outlook[outlook.store_id == 3]
    assert constant_outlook.sale_date.tolist() == [
        START_DATE + timedelta(100 + day) for day in range(30)
    ]
    assert np.allclose(constant_outlook.forecast, 7.5)


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (sales.sales_arima_forecast, 22),
        (sales.sales_sarima_forecast, 15),
        (sales.sales_trend_season_forecast, 15),
    ],
)
def test_forecasts_are_accurate_on_holdout_data(spark, tables, tmp_path, query, limit):
    forecasts = query(spark, tables, str(tmp_path)).toPandas()
    assert (
        forecasts.forecast.ge(0).all()
        and forecasts.groupby("store_id").horizon.nunique().eq(60).all()
    )
    open_days = forecasts[forecasts.actual > 1]
    assert (100 * (open_days.forecast / open_days.actual - 1).abs()).groupby(
        open_days.store_id
    ).mean().median() < limit
    assert (
        pd.read_parquet(tmp_path / "fits")
        .query("status == 'ok'")
        .parameters.map(len)
        .ge(5)
        .all()
    )


def test_holdout_data_does_not_leak_into_forecasts(spark, tmp_path):
    series = {1: NOISE, 2: np.append(NOISE[:-60], NOISE[-60:] * 3)}
    rows = [
        (store, START_DATE + timedelta(day), x)
        for store, values in series.items()
        for day, x in enumerate(values)
    ]
    forecasts_df = sales.sales_trend_season_forecast(
        spark, write_table(tmp_path, DAILY_SALES, rows)
    )
    assert len(set(collect_sorted_rows(forecasts_df, "sale_date", "forecast"))) == 60


def test_price_job_beats_baseline_and_reports_skipped_tickers(spark, tables, tmp_path):
    forecasts = prices.price_forecast_job(spark, tables, str(tmp_path)).toPandas()
    for _, rows in forecasts.groupby("ticker"):
        model_mse, baseline_mse = (
            np.mean((rows.actual - rows[name]) ** 2)
            for name in ("forecast", "baseline")
        )
        assert set(rows.winner) == {"model" if model_mse < baseline_mse else "baseline"}
        assert np.allclose(
            rows.mape,
            100
            * np.mean((rows.actual - rows.forecast).abs() / (rows.actual.abs() + 1e-8)),
        )
    assert forecasts.groupby("ticker").winner.first().eq("model").mean() >= 0.5
    skipped_tickers, all_tickers = (
        set(pd.read_parquet(tmp_path / name).ticker)
        for name in ("set_aside", "integrity")
    )
    assert skipped_tickers == all_tickers - set(forecasts.ticker)
    assert pd.read_parquet(tmp_path / "losses").chosen.sum() == 1


def test_price_job_learns_synthetic_sine_wave(spark, tmp_path):
    closes = 100 + 10 * np.sin(np.arange(300) * 0.7)
    bars = [
        (day, "WAVE", START_DATE + timedelta(day), x, x, x, x, 1)
        for day, x in enumerate(closes)
    ]
    forecasts = prices.price_forecast_job(
        spark, write_table(tmp_path, STOCK_PRICES, bars)
    ).toPandas()
    assert len(forecasts) == 56 and set(forecasts.decision) == {"deploy"}
    assert np.allclose(forecasts.forecast, forecasts.actual, atol=0.1)

    lags, acf = np.transpose(
        collect_sorted_rows(
            prices.price_autocorrelation(spark, str(tmp_path)), "lag", "acf"
        )
    )
    assert len(lags) == 120 and np.allclose(
        acf, np.cos(lags * 0.7) * (1 - lags / 300), atol=0.02
    )
