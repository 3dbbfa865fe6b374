"""Exact percentiles, box plots, histograms, moments and correlations.

Spark's exact ``percentile`` and ``median`` hold all distinct values of a group in one task.
These operators instead aggregate to value counts first and rank them across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import constant_array, quoted
from plumbline.operators.groups import join_groups, fill_missing_counts
from plumbline.operators.ordering import with_running_sums
from plumbline.runtime import broadcast_if_small

QUARTILES = {"q1": 25, "q2": 50, "q3": 75}
WHISKER_IQR_MULTIPLIER = 1.5


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct non-null ``value`` per group, with its count ``n`` and cumulative count ``upto``."""
    non_null = df.select(*keys, F.col(value_col).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    counts = non_null.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    return with_running_sums(counts, keys, ["value"], {"upto": "n"})


def compute_percentiles(
    cumulative_counts: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact integer percentiles from the output of :func:`compute_cumulative_counts`.

    Returns ``(keys, percentile, value)``. Percentile p lies at position ``p / 100 * (n - 1)`` of
    the sorted values, linearly interpolated between the two adjacent values.
    """
    max_index = "greatest(upto_total - 1, 1)"
    is_candidate = f"upto - n <= 1 OR (100 * upto) div {max_index} > (100 * (upto - n - 1)) div {max_index}"
    adjacent_values = (
        cumulative_counts.filter(is_candidate)
        .withColumn("percentile", F.explode(constant_array(percentiles, "int")))
        .selectExpr(
            "*",
            "(percentile * (upto_total - 1)) div 100 AS _index",
            "percentile * (upto_total - 1) % 100 / 100 AS _fraction",
        )
        .filter("upto > _index AND upto - n <= _index + 1")
    )
    interpolated = "min(value) + (max(value) - min(value)) * max(_fraction) AS value"
    return adjacent_values.groupBy(*keys, "percentile").agg(F.expr(interpolated))


def compute_quartiles(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``q1``, ``q2`` and ``q3`` per group from the output of :func:`compute_cumulative_counts`."""
    aggs = (
        F.expr(f"max(IF(percentile = {percent}, value, NULL)) AS {name}")
        for name, percent in QUARTILES.items()
    )
    return (
        compute_percentiles(cumulative_counts, keys, list(QUARTILES.values()))
        .groupBy(*keys)
        .agg(*aggs)
    )


def compute_boxplot_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group.

    A whisker ends at the furthest value within 1.5 interquartile ranges of the box, and never
    inside the box.
    """
    counts = compute_cumulative_counts(df, keys, value_col)
    flagged = join_groups(
        counts, broadcast_if_small(compute_quartiles(counts, keys)), keys
    ).selectExpr(
        "*",
        f"value < q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS _below",
        f"value > q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS _above",
    )
    return flagged.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.expr("least(min(IF(_below, NULL, value)), max(q1)) AS whisker_low"),
        F.expr("greatest(max(IF(_above, NULL, value)), max(q3)) AS whisker_high"),
        F.expr("sum(IF(_below, n, 0)) AS n_low_outliers"),
        F.expr("sum(IF(_above, n, 0)) AS n_high_outliers"),
    )


def compute_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bins: int,
    min_range: float = 0.0,
) -> DataFrame:
    """Compute an equal-width histogram over each group's range, including empty bins.

    The last bin includes its upper edge. A range that is zero or narrower than ``min_range`` is
    widened by 0.5 on both sides. Returns ``bin``, ``range_start``, ``bin_width``, ``bin_start``,
    ``bin_end``, ``n`` and ``density``.
    """
    values = df.select(*keys, F.col(value_col).cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    ranges = (
        values.groupBy(*keys)
        .agg(
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
            F.count("*").alias("_values"),
        )
        .withColumn(
            "_margin", F.expr(f"IF(_max = _min OR _max - _min < {min_range}, 0.5D, 0D)")
        )
        .select(
            *keys,
            "_values",
            F.expr("_min - _margin AS range_start"),
            F.expr("_max + _margin AS _end"),
        )
    )
    # The 1e-9 keeps a value on a bin edge in the upper bin despite floating-point error.
    bin_index = f"least({bins - 1}, floor(try_divide({bins} * (_value - range_start), _end - range_start) + 1e-9))"
    group_cols = [*keys, "range_start", "_end", "_values"]
    counts = (
        join_groups(values, broadcast_if_small(ranges), keys)
        .groupBy(*group_cols, F.expr(f"int({bin_index}) AS bin"))
        .agg(F.count("*").alias("n"))
    )
    return (
        fill_missing_counts(counts, group_cols, {"bin": range(bins)})
        .withColumn("bin_width", F.expr(f"(_end - range_start) / {bins}"))
        .selectExpr(
            *map(quoted, keys),
            "bin",
            "range_start",
            "bin_width",
            "range_start + bin * bin_width AS bin_start",
            "range_start + (bin + 1) * bin_width AS bin_end",
            "n",
            "try_divide(n, bin_width) / _values AS density",
        )
    )


def compute_moments(
    df: DataFrame, keys: Sequence[str], value_col: str, min_variance: float = 1e-18
) -> DataFrame:
    """Compute the count, mean, population skewness and excess kurtosis per group.

    Skewness and kurtosis are null when the group's variance is below ``min_variance``.
    """
    has_variance = F.var_pop(value_col) >= min_variance
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(value_col).alias("mean"),
            F.when(has_variance, F.skewness(value_col)).alias("skew"),
            F.when(has_variance, F.kurtosis(value_col)).alias("excess_kurtosis"),
        )
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns in a single pass.

    Each pair uses the ``n`` rows where both columns are non-null. ``r`` is null if either column
    is constant across those rows.
    """
    pairs = ", ".join(
        f"struct({i} AS i, {j} AS j, double({quoted(columns[i])}) AS x, double({quoted(columns[j])}) AS y)"
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    )
    # An all-null row does not affect the statistics, but keeps every pair in the result for empty input.
    null_row = df.sparkSession.range(1).drop("id")
    non_null = "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)"
    has_variance = f"min(x) {non_null} < max(x) {non_null} AND min(y) {non_null} < max(y) {non_null}"
    r = f"try_divide(covar_pop(x, y), stddev_pop(x) {non_null} * stddev_pop(y) {non_null})"
    triangular = (
        df.unionByName(null_row, allowMissingColumns=True)
        .selectExpr(f"inline(array({pairs}))")
        .groupBy("i", "j")
        .agg(F.expr("count(x, y) AS n"), F.expr(f"IF({has_variance}, {r}, NULL) AS r"))
    )
    names = constant_array(columns, "string")
    return triangular.selectExpr(
        "explode(array_distinct(array(array(i, j), array(j, i)))) AS pair", "n", "r"
    ).select(
        F.get(names, F.col("pair")[0]).alias("column_a"),
        F.get(names, F.col("pair")[1]).alias("column_b"),
        "n",
        F.expr("IF(abs(r) > 1, sign(r), r) AS r"),
    )


def with_label_rank(matrix: DataFrame, label_col: str) -> DataFrame:
    """Add ``label_rank`` to a correlation matrix, ranking features by absolute correlation with the label."""
    is_ranked = (
        (F.col("column_b") == label_col)
        & (F.col("column_a") != label_col)
        & F.col("r").isNotNull()
    )
    rank_window = Window.partitionBy(is_ranked).orderBy(
        F.bround(F.abs("r"), 9).desc(), "column_a"
    )
    return matrix.withColumn(
        "label_rank", F.when(is_ranked, F.row_number().over(rank_window))
    )
