"""Daily price bars: loading, validation and return statistics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from plumbline.functions.columns import all_of
from plumbline.functions.numbers import finite_or_null
from plumbline.functions.windows import (
    annualised_volatility,
    rebase,
    relative_change,
    rolling,
    unbounded_window,
)
from plumbline.operators.cleaning import deduplicate_keep_first
from plumbline.operators.diagnostics import compute_autocorrelation
from plumbline.operators.distributions import compute_histogram, compute_moments
from plumbline.operators.groups import join_groups
from plumbline.operators.ordering import with_position, with_lag
from plumbline.operators.per_series import pack_series
from plumbline.operators.profiling import count_rule_violations
from plumbline.runtime import deal_by
from plumbline.sources.schemas import STOCK_PRICES
from plumbline.sources.tables import read_table, require_non_empty

TICKER = ["ticker"]
PRICES = ("open_price", "high_price", "low_price", "close_price")
MOVING_AVERAGE_WINDOWS = (20, 60)
VOLATILITY_WINDOWS = (20, 30, 60)


def load_ticker(
    spark: SparkSession, source: str, *, ticker: str, multiline: bool = False
) -> DataFrame:
    """Load one ticker's raw bars, numbered in date order, raising if there are none.

    Set ``multiline`` for CSV files with line breaks inside fields. Such files cannot be split across tasks.
    """
    bars = read_table(spark, source, replace(STOCK_PRICES, free_text=multiline)).filter(
        F.col("ticker") == ticker
    )
    numbered = with_position(bars, [], [F.asc_nulls_last("trade_date"), "bar_id"])
    price_exprs = (f"nanvl({name}, NULL) AS {name}" for name in PRICES)
    return require_non_empty(
        numbered, f"{source} for the ticker {ticker!r}"
    ).selectExpr("bar_id", "ticker", "position", "trade_date", *price_exprs, "volume")


def price_integrity_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of each validation rule per ticker and set ``passed`` if there are none.

    Out-of-order bars are also counted, but do not fail validation because sorting fixes them.
    """
    bars = read_table(spark, source, STOCK_PRICES)
    rules = _bar_rules()
    violation_counts = bars.groupBy("ticker").agg(
        F.count("*").alias("n_bars"),
        *(count_rule_violations(rule).alias(name) for name, rule in rules.items()),
        F.expr("count_if(trade_date IS NULL) AS missing_dates"),
        F.expr("count(trade_date) - count(DISTINCT trade_date) AS repeated_dates"),
    )
    dated_bars = bars.filter("trade_date IS NOT NULL").select(
        "ticker", "bar_id", "trade_date"
    )
    with_previous_date = with_lag(dated_bars, TICKER, ["bar_id"], "trade_date")
    late_counts = (
        with_previous_date.filter("trade_date < previous").groupBy("ticker").count()
    )
    total_violations_sql = " + ".join([*rules, "missing_dates", "repeated_dates"])
    return join_groups(violation_counts, late_counts, TICKER, "left").selectExpr(
        *violation_counts.columns,
        "coalesce(count, 0) AS late_bars",
        f"{total_violations_sql} = 0 AS passed",
    )


def price_indicators(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily returns, a price index rebased to 100, moving averages and annualised volatility."""
    window = ticker_date_window()
    return _compute_daily_returns(spark, source).select(
        "*",
        rebase("close_price", window).alias("index_100"),
        *(
            rolling(F.avg, "close_price", window, size).alias(f"sma_{size}")
            for size in MOVING_AVERAGE_WINDOWS
        ),
        *(
            annualised_volatility("daily_return", window, size).alias(f"vol_{size}")
            for size in VOLATILITY_WINDOWS
        ),
    )


def price_return_moments(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean, skewness and excess kurtosis of each ticker's daily returns."""
    return compute_return_moments(_compute_daily_returns(spark, source))


def compute_return_moments(returns: DataFrame) -> DataFrame:
    """Compute :func:`price_return_moments` for any DataFrame with one ``daily_return`` per ticker and date."""
    return compute_moments(returns, TICKER, "daily_return").withColumnsRenamed(
        {"n": "n_returns", "mean": "mean_return"}
    )


def price_return_histogram(
    spark: SparkSession, source: str, *, bins: int = 60
) -> DataFrame:
    """Compute a histogram of each ticker's daily percentage returns."""
    pct_returns = _compute_daily_returns(spark, source).selectExpr(
        "ticker", "100 * daily_return AS percent"
    )
    histogram = compute_histogram(pct_returns, TICKER, "percent", bins, min_range=1e-9)
    return histogram.select("ticker", "bin", "bin_start", "bin_end", "n")


def price_autocorrelation(
    spark: SparkSession, source: str, *, max_lag: int = 120
) -> DataFrame:
    """Compute the autocorrelation of each ticker's closing prices, to help choose a model's lookback length."""
    closes = pack_series(
        _compute_daily_returns(spark, source), TICKER, "trade_date", "close_price"
    )
    return compute_autocorrelation(closes, TICKER, max_lag)


def read_validated_bars(spark: SparkSession, source: str) -> DataFrame:
    """Read the bars of tickers that pass the integrity checks, adding per-ticker ``position`` and ``n_bars``.

    Bars are first aggregated to one row per ticker and date, which detects duplicate dates and bounds
    the size of each window partition.
    """
    daily_bars = (
        read_table(spark, source, STOCK_PRICES)
        .groupBy("ticker", "trade_date")
        .agg(
            F.max("close_price").alias("close_price"),
            F.max("volume").alias("volume"),
            (
                (count_rule_violations(all_of(_bar_rules().values())) == 0)
                & (F.count("trade_date") == 1)
            ).alias("sound"),
        )
    )
    window = ticker_date_window()
    flagged_bars = deal_by(daily_bars, TICKER).withColumns(
        {
            "sound": F.bool_and("sound").over(unbounded_window(window)),
            "position": F.row_number().over(window),
            "n_bars": F.count("*").over(unbounded_window(window)),
        }
    )
    return flagged_bars.filter("sound").drop("sound")


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def _bar_rules() -> dict[str, Column]:
    high = finite_or_null("high_price")
    low = finite_or_null("low_price")
    close = finite_or_null("close_price")
    return {
        "bad_high_low": high >= low,
        "bad_high_close": high >= close,
        "bad_low_close": low <= close,
        "bad_volume": F.col("volume") > 0,
    }


def _compute_daily_returns(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily returns from the first valid closing price per ticker and date."""
    valid_bars = read_table(spark, source, STOCK_PRICES).filter(
        F.isnotnull("trade_date") & (finite_or_null("close_price") > 0)
    )
    closes = deduplicate_keep_first(
        valid_bars, ["ticker", "trade_date"], "bar_id"
    ).select("ticker", "trade_date", "close_price")
    return deal_by(closes, TICKER).withColumn(
        "daily_return", relative_change("close_price", ticker_date_window())
    )
