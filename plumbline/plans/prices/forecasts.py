"""Next-day closing price forecasts, backtests and deployment decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.numbers import floor_fraction
from plumbline.functions.windows import (
    previous_values,
    relative_change,
    weighted_average_forecast,
)
from plumbline.models.linear import LinearModel, fit_ridge_path
from plumbline.operators.decisions import decide_deployment
from plumbline.operators.evaluation import compute_backtest_metrics
from plumbline.operators.scaling import (
    min_max_bounds,
    min_max_inverse_scale,
    min_max_scale,
)
from plumbline.operators.splits import split_by_position
from plumbline.plans.prices.bars import (
    TICKER,
    ticker_date_window,
    price_indicators,
    price_integrity_checks,
    compute_return_moments,
    read_validated_bars,
)
from plumbline.runtime import materialize, run_concurrently, create_local_df
from plumbline.sources.outputs import Outputs

LOOKBACK_BARS = 20
TRAIN_FRACTION = 0.8
VALIDATION_FRACTION = 0.1
# Min-max scaling range for each feature channel, in the order the channels appear in a sequence.
CHANNEL_RANGES = {
    "close_price": (0.0, 1.0),
    "return_pct": (-1.0, 1.0),
    "volume": (0.0, 1.0),
}
RIDGE_PENALTIES = (0.01, 1.0, 100.0)


def price_baseline_gate(
    spark: SparkSession, source: str, *, days: int = 5
) -> DataFrame:
    """Backtest a weighted moving average on the last 20% of each valid ticker's closes and decide on deployment."""
    test_forecasts = (
        read_validated_bars(spark, source)
        .withColumnRenamed("close_price", "actual")
        .withColumn(
            "forecast", weighted_average_forecast("actual", ticker_date_window(), days)
        )
        .filter(
            (F.col("position") - 1 > floor_fraction("n_bars", TRAIN_FRACTION))
            & F.isnotnull("forecast")
        )
    )
    return compute_backtest_metrics(test_forecasts, TICKER, "trade_date").withColumn(
        "decision", decide_deployment("mape")
    )


def price_training_sequences(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build scaled 20-bar input sequences with the next close as the target, split chronologically.

    Also writes ``scaling_bounds``, used to convert scaled predictions back to prices.
    """
    sequences = _build_sequences(spark, source)
    Outputs(spark, output).write(scaling_bounds=_extract_scaling_bounds(sequences))
    return sequences.select("ticker", "trade_date", "history", "target", "split")


def price_forecast_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Forecast next-day closes from raw bars, compare them with a baseline and decide on deployment per ticker.

    A single ridge regression across all tickers predicts the change in the scaled close from the full
    lookback window. Its penalty is selected on the validation split.

    Writes ``integrity``, ``set_aside``, ``indicators``, ``return_moments``, ``scaling_bounds``,
    ``model``, ``losses``, ``metrics`` and ``forecasts``. Returns ``forecasts``.
    """
    outputs = Outputs(spark, output)
    forecasts, _ = run_concurrently(
        spark,
        lambda: _forecast(spark, source, outputs),
        lambda: _write_descriptive_reports(spark, source, outputs),
    )
    return forecasts


def _write_descriptive_reports(
    spark: SparkSession, source: str, outputs: Outputs
) -> None:
    reports = outputs.write(
        integrity=lambda: price_integrity_checks(spark, source),
        indicators=lambda: price_indicators(spark, source),
    )
    excluded_tickers = reports["integrity"].filter(
        f"NOT passed OR n_bars <= {LOOKBACK_BARS}"
    )
    outputs.write(
        set_aside=excluded_tickers.selectExpr(
            "ticker", "n_bars", "IF(passed, 'too_short', 'failed_checks') AS reason"
        ),
        return_moments=compute_return_moments(reports["indicators"]),
    )


def _forecast(spark: SparkSession, source: str, outputs: Outputs) -> DataFrame:
    last_close = F.element_at("history", -1)[0]
    sequences = _build_sequences(spark, source).withColumns(
        {"features": F.flatten("history"), "last_close": last_close}
    )
    samples = materialize(
        sequences.withColumn("label", F.expr("target - last_close")).drop("history")
    )
    model, losses = _fit_change_model(samples)
    forecast = min_max_inverse_scale(
        F.col("last_close") + model.predict("features"), "close_price_bounds"
    )
    test_forecasts = materialize(
        samples.filter("split = 'test'").select(
            "ticker",
            "trade_date",
            F.col("close_price").alias("actual"),
            "baseline",
            forecast.alias("forecast"),
        )
    )
    unpivoted_forecasts = test_forecasts.selectExpr(
        "ticker",
        "trade_date",
        "actual",
        "stack(2, 'model', forecast, 'baseline', baseline) AS (predictor, forecast)",
    )
    metrics = outputs.write(
        metrics=compute_backtest_metrics(
            unpivoted_forecasts, ["ticker", "predictor"], "trade_date"
        ),
        scaling_bounds=_extract_scaling_bounds(samples),
        model=model.to_frame(spark),
        losses=losses,
    )["metrics"]
    ticker_summary = metrics.groupBy("ticker").agg(
        F.expr("max(IF(predictor = 'model', mape, NULL)) AS mape"),
        F.expr("min_by(predictor, struct(rmse, predictor)) AS winner"),
    )
    decisions = ticker_summary.select(
        "ticker", "mape", decide_deployment("mape").alias("decision"), "winner"
    )
    return outputs.keep("forecasts", test_forecasts.join(decisions, "ticker"))


def _fit_change_model(samples: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Fit the candidate models and return the one with the lowest validation loss, plus every candidate's MSE.

    The first candidate predicts no change and is the fallback when there is no training data.
    """
    spark = samples.sparkSession
    train = samples.filter("split = 'train'")
    candidates = {
        "no_change": LinearModel([0.0] * (LOOKBACK_BARS * len(CHANNEL_RANGES)), 0.0)
    }
    if not train.isEmpty():
        ridge_models = fit_ridge_path(train, RIDGE_PENALTIES)
        candidates |= {
            f"ridge_{penalty:g}": model
            for penalty, model in zip(RIDGE_PENALTIES, ridge_models)
        }
    mse_exprs = (
        F.avg((F.col("label") - model.predict("features")) ** 2)
        for model in candidates.values()
    )
    mse_by_split = (
        samples.filter("split != 'test'").groupBy("split").agg(F.array(*mse_exprs))
    )
    losses = dict.fromkeys(("train", "validation"), [None] * len(candidates)) | dict(
        mse_by_split.collect()
    )
    loss_rows = list(zip(candidates, losses["train"], losses["validation"]))
    best_name, *_ = min(loss_rows, key=lambda row: row[-1] or 0.0)
    losses_df = create_local_df(
        spark, loss_rows, "model string, train_loss double, validation_loss double"
    )
    return candidates[best_name], losses_df.withColumn(
        "chosen", F.col("model") == best_name
    )


def _build_sequences(spark: SparkSession, source: str) -> DataFrame:
    window = ticker_date_window()
    bars = read_validated_bars(spark, source).withColumns(
        {
            "return_pct": F.zeroifnull(100 * relative_change("close_price", window)),
            "baseline": weighted_average_forecast("close_price", window),
            "sets_bounds": F.col("position")
            <= floor_fraction("n_bars", TRAIN_FRACTION),
        }
    )
    scaled = F.array(
        *(
            min_max_scale(name, f"{name}_bounds", *feature_range)
            for name, feature_range in CHANNEL_RANGES.items()
        )
    )
    sequence_position = F.col("position") - LOOKBACK_BARS
    n_sequences = F.col("n_bars") - LOOKBACK_BARS
    split = split_by_position(
        sequence_position, n_sequences, TRAIN_FRACTION, VALIDATION_FRACTION
    )
    return (
        bars.withColumns(
            {
                f"{name}_bounds": min_max_bounds(name, "sets_bounds", window)
                for name in CHANNEL_RANGES
            }
        )
        .withColumn("scaled", scaled)
        .withColumn("history", previous_values("scaled", window, LOOKBACK_BARS))
        .filter(F.col("position") > LOOKBACK_BARS)
        .withColumns({"target": F.col("scaled")[0], "split": split})
    )


def _extract_scaling_bounds(sequences: DataFrame) -> DataFrame:
    ticker_bounds = sequences.filter("position = n_bars").select(
        "ticker", *(F.col(f"{name}_bounds").alias(name) for name in CHANNEL_RANGES)
    )
    channel_bounds = ticker_bounds.unpivot(
        "ticker", list(CHANNEL_RANGES), "channel", "bounds"
    )
    return channel_bounds.select("ticker", "channel", "bounds.*")
