"""Daily sales per store: cleaning and exploratory analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.windows import difference, rolling
from plumbline.operators import diagnostics
from plumbline.operators.cleaning import assert_no_nulls
from plumbline.operators.per_series import pack_series
from plumbline.operators.series import (
    clean_daily_series,
    fill_report,
    profile_series,
    align_year_over_year,
)
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import DAILY_SALES
from plumbline.sources.tables import read_series_csv, read_table

STORE = ["store_id"]
VARIANT = [*STORE, "variant"]
DATE = "sale_date"


def profile_sales_csv(
    spark: SparkSession, source: str, *, key: str = "store_id", date: str = "date"
) -> DataFrame:
    """Profile the range, frequency and missing values of each store's series in a sales CSV.

    The value column is inferred as the first column whose name contains sales, revenue or orders.
    """
    raw_sales, value_column = read_series_csv(spark, source, key, date)
    profile = profile_series(raw_sales, [key], date, "value")
    return profile.select(
        key, F.lit(value_column).alias("value_column"), *profile.columns[1:]
    )


def sales_clean_series(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a gap-filled daily sales series per store, flagging interpolated days.

    Also writes ``fill_report``.
    """
    Outputs(spark, output).write(fill_report=sales_fill_report(spark, source))
    return load_daily_series(spark, source, in_blocks=True)


def sales_fill_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of gap-filled days per store, and which stores are dropped because all amounts are missing."""
    return fill_report(read_table(spark, source, DAILY_SALES), STORE, DATE, "amount")


def sales_rolling_stats(
    spark: SparkSession, source: str, *, days: int = 30
) -> DataFrame:
    """Compute the centred rolling mean and standard deviation of each store's sales, plus the day-over-day change."""
    window = Window.partitionBy(*STORE).orderBy(DATE)
    return load_daily_series(spark, source).select(
        *STORE,
        DATE,
        "sales",
        rolling(F.avg, "sales", window, days, centered=True).alias(f"mean_{days}"),
        rolling(F.stddev_samp, "sales", window, days, centered=True).alias(
            f"std_{days}"
        ),
        difference("sales", window).alias("change"),
    )


def sales_year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Align each store's first two calendar years of sales for a year-over-year comparison."""
    return align_year_over_year(load_daily_series(spark, source), STORE, DATE, "sales")


def sales_autocorrelation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of raw and differenced sales, up to lag 40."""
    return diagnostics.compute_autocorrelation(
        build_sales_variants(pack_sales_series(load_daily_series(spark, source))),
        VARIANT,
    )


def sales_stationarity_test(spark: SparkSession, source: str) -> DataFrame:
    """Run the augmented Dickey-Fuller stationarity test on each store's raw and differenced sales."""
    return diagnostics.run_adf_test(
        build_sales_variants(pack_sales_series(load_daily_series(spark, source))),
        VARIANT,
    )


def sales_seasonal_decompose(
    spark: SparkSession, source: str, *, period: int = 7
) -> DataFrame:
    """Decompose each store's sales into trend, seasonal (weekly by default) and residual components."""
    return diagnostics.decompose_series(
        load_daily_series(spark, source), STORE, DATE, "sales", period
    )


def load_daily_series(
    spark: SparkSession, source: str, *, in_blocks: bool = False
) -> DataFrame:
    """Load the same rows as :func:`sales_clean_series` for downstream steps, without writing a report."""
    series = clean_daily_series(
        read_table(spark, source, DAILY_SALES),
        STORE,
        DATE,
        "amount",
        in_blocks=in_blocks,
    )
    return assert_no_nulls(series.withColumnRenamed("amount", "sales"), ["sales"])


def pack_sales_series(series: DataFrame) -> DataFrame:
    """Pack the cleaned sales series into one row per store."""
    return pack_series(series, STORE, DATE, "sales")


def build_sales_variants(packed: DataFrame) -> DataFrame:
    """Return the raw and differenced variants of each packed series."""
    return diagnostics.with_differenced_variant(packed, STORE)
