"""Feature scaling using statistics fitted on the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, as_column, constant_array, quoted
from plumbline.functions.windows import unbounded_window
from plumbline.operators.features import feature_array
from plumbline.runtime import create_local_df

MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Standardizer:
    """Standard scaler using each column's mean and population standard deviation.

    MLlib's scaler divides by the sample standard deviation and zeroes constant columns; this one
    divides a constant column by 1.
    """

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Standardizer:
        """Compute the statistics of all columns in a single pass."""
        return cls(
            list(columns),
            *compute_element_stats(train_df, feature_array(columns), len(columns)),
        )

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> Standardizer:
        """Restore a scaler from the output of :meth:`to_frame`."""
        _, *fields = zip(
            *sorted(
                stats_df.select("position", "feature", "mean", "deviation").collect()
            )
        )
        return cls(*map(list, fields))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Export the fitted statistics, one row per feature, so they can be saved for later scoring."""
        rows = zip(range(len(self.columns)), self.columns, self.means, self.deviations)
        return create_local_df(
            spark, rows, "position int, feature string, mean double, deviation double"
        )

    def features(self) -> Column:
        """Return the standardised features as an array column."""
        scaled = (
            f"({quoted(name)} - double('{mean!r}')) / double('{stddev!r}')"
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        )
        return F.expr(f"array({', '.join(scaled)})")


def compute_element_stats(
    train_df: DataFrame, values: ColumnLike, size: int
) -> tuple[list[float], list[float]]:
    """Compute an array column's element-wise mean and population standard deviation (1 for constant elements)."""
    elements = train_df.select(F.posexplode(values).alias("place", "value"))
    element_stats = elements.groupBy("place").agg(F.avg("value"), F.stddev_pop("value"))
    means, stddevs = [0.0] * size, [1.0] * size
    for index, mean, stddev in element_stats.dropna().collect():
        means[index], stddevs[index] = mean, stddev if stddev >= MIN_STDDEV else 1.0
    return means, stddevs


def standardize_elements(
    values: ColumnLike, means: Sequence[float], stddevs: Sequence[float]
) -> Column:
    """Standardise an array column using the statistics from :func:`compute_element_stats`."""
    mean_array = constant_array(means, "double")
    stddev_array = constant_array(stddevs, "double")
    return F.transform(
        values, lambda value, i: (value - F.get(mean_array, i)) / F.get(stddev_array, i)
    )


def min_max_bounds(
    value: ColumnLike, is_train: ColumnLike, window: WindowSpec
) -> Column:
    """Return the minimum (``low``) and range (``span``) of a series' training values; ``span`` is 1 if constant."""
    train_value = F.when(as_column(is_train), as_column(value).cast("double"))
    low = F.min(train_value).over(unbounded_window(window))
    high = F.max(train_value).over(unbounded_window(window))
    return F.struct(
        low.alias("low"), F.when(high > low, high - low).otherwise(1.0).alias("span")
    )


def min_max_scale(
    value: ColumnLike, bounds: ColumnLike, start: float = 0.0, end: float = 1.0
) -> Column:
    """Rescale values from the fitted bounds to ``[start, end]``. Out-of-range values are not clipped."""
    bounds = as_column(bounds)
    return (as_column(value) - bounds["low"]) / bounds["span"] * (end - start) + start


def min_max_inverse_scale(
    scaled: ColumnLike, bounds: ColumnLike, start: float = 0.0, end: float = 1.0
) -> Column:
    """Invert :func:`min_max_scale`."""
    bounds = as_column(bounds)
    return (as_column(scaled) - start) / (end - start) * bounds["span"] + bounds["low"]
