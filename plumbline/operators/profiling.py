"""Data quality profiling: missing values, duplicates, range violations, irregular intervals and class imbalance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.categories import fill_null_with_unknown
from plumbline.functions.columns import ColumnLike, as_column
from plumbline.functions.numbers import finite_or_null, divide_and_round
from plumbline.operators.distributions import (
    compute_quartiles,
    compute_cumulative_counts,
)
from plumbline.operators.groups import (
    union_tables,
    get_top_n_per_group,
    fill_missing_counts,
)
from plumbline.operators.ordering import with_lag
from plumbline.runtime import materialize, create_local_df
from plumbline.sources.tables import require_columns

Ranges = Mapping[str, tuple[float, float]]

NEAR_CONSTANT_STDDEV = 0.01


def nullify_non_finite(df: DataFrame) -> dict[str, Column]:
    """Map each column name to an expression that replaces NaN and infinity with null."""
    return {
        name: finite_or_null(name) if dtype in ("double", "float") else F.col(name)
        for name, dtype in df.dtypes
    }


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, and count and percentage of missing values."""
    return _missing_by_column(df.agg(*_non_missing_counts(df)), df)


def _non_missing_counts(df: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.array(*map(F.count, nullify_non_finite(df).values())).alias("present"),
    ]


def _missing_by_column(counts: DataFrame, df: DataFrame) -> DataFrame:
    names, types = zip(*df.dtypes)
    return (
        counts.select("n_rows", F.posexplode("present"))
        .select(
            F.get(F.lit(list(names)), "pos").alias("column_name"),
            F.get(F.lit(list(types)), "pos").alias("data_type"),
            "n_rows",
            F.expr("n_rows - col AS n_missing"),
        )
        .withColumn(
            "pct_missing", divide_and_round(F.col("n_missing") * 100, "n_rows", 2)
        )
    )


def count_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the duplicate count ``n``, by ``keys`` or all columns, excluding first occurrences."""
    group_counts = df.groupBy(*(keys or df.columns)).agg(F.count("*").alias("_copies"))
    return group_counts.agg(F.expr("coalesce(sum(_copies - 1), 0) AS n"))


def is_out_of_range(name: str, ranges: Ranges) -> Column:
    """Check whether a column's value is outside its inclusive range. Null input yields null."""
    return ~F.col(name).between(*ranges[name])


def count_range_violations(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Return the out-of-range count ``n`` for each column in ``ranges``. Nulls are not violations."""
    return _violations_by_rule(df.agg(*_violation_counts(df, ranges)), ranges)


def _violation_counts(df: DataFrame, ranges: Ranges) -> list[Column]:
    require_columns(df, ranges)
    return [F.count_if(is_out_of_range(name, ranges)).alias(name) for name in ranges]


def _violations_by_rule(counts: DataFrame, ranges: Ranges) -> DataFrame:
    return counts.unpivot([], list(ranges), "column_name", "n")


def find_out_of_range_values(
    df: DataFrame, ranges: Ranges, order_by: str, limit: int = 8
) -> DataFrame:
    """Collect each column's first ``limit`` distinct out-of-range values, by ``order_by``, into ``offenders``."""
    require_columns(df, ranges)
    invalid = df.select(
        order_by,
        *(
            F.when(is_out_of_range(name, ranges), F.col(name)).alias(name)
            for name in ranges
        ),
    )
    first_seen = (
        invalid.unpivot([order_by], list(ranges), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").cast("double").alias("value"))
        .agg(F.min(order_by).alias("first_seen"))
    )
    return (
        get_top_n_per_group(first_seen, ["column_name"], ["first_seen", "value"], limit)
        .groupBy("column_name")
        .agg(F.expr("sort_array(collect_list(struct(rank, value))).value AS offenders"))
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    keys = ["column_name"]
    values = df.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns)
    ).unpivot([], list(columns), "column_name", "value")
    summary = values.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    # Safe to broadcast: each side of the joins has at most one row per profiled column.
    return (
        create_local_df(
            df.sparkSession, [(name,) for name in columns], "column_name string"
        )
        .join(F.broadcast(summary), keys, "left")
        .join(
            F.broadcast(
                compute_quartiles(
                    compute_cumulative_counts(values, keys, "value"), keys
                )
            ),
            keys,
            "left",
        )
        .selectExpr(
            *keys,
            "coalesce(n, 0) AS n",
            "mean",
            "std",
            "min_value",
            "q1",
            "q2",
            "q3",
            "max_value",
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and ``value``, including nulls. Columns must share a type."""
    values = df.unpivot([], list(columns), "column_name", "value")
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def compute_cardinalities(counts: DataFrame) -> DataFrame:
    """Count the distinct non-null values per column from the output of :func:`value_counts`."""
    return counts.groupBy("column_name").agg(F.count("value").alias("n_distinct"))


def get_top_categories(
    df: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return each column's most frequent values and its cardinality, breaking ties by ascending value."""
    counts = value_counts(df, columns).filter("value IS NOT NULL")
    top_values = get_top_n_per_group(
        counts, ["column_name"], [F.desc("n"), "value"], limit
    )
    cardinalities = F.broadcast(compute_cardinalities(counts))
    return top_values.join(cardinalities, "column_name").selectExpr(
        "column_name", "rank", "value AS category", "n", "n_distinct"
    )


def compute_class_balance(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the count, share of all rows, imbalance ratio and class weight per label column and class.

    Weights are balanced so that every class has the same total: labelled rows / (classes * rows in the class).
    """
    counts = value_counts(df, labels)
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    column_stats = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.expr(
            f"try_divide(max(n) {non_null_filter}, min(n) {non_null_filter}) AS imbalance_ratio"
        ),
        F.expr(f"avg(n) {non_null_filter} AS mean_class_size"),
    )
    return (
        counts.join(F.broadcast(column_stats), "column_name")
        .filter("value IS NOT NULL")
        .selectExpr(
            "column_name AS label_column",
            "value AS class_value",
            "n",
            "n / n_rows AS share",
            "imbalance_ratio",
            "mean_class_size / n AS class_weight",
        )
    )


def compute_subgroup_crosstab(
    df: DataFrame, dimensions: Sequence[str], label: str, classes: Sequence[str]
) -> DataFrame:
    """Compute class counts and shares per dimension and subgroup, along with the overall class shares."""
    counts = (
        df.filter(F.col(label).isin(*classes))
        .unpivot([label], list(dimensions), "dimension", "subgroup")
        .groupBy(
            "dimension", fill_null_with_unknown("subgroup").alias("subgroup"), label
        )
        .agg(F.count("*").alias("n"))
    )
    crosstab = materialize(
        fill_missing_counts(counts, ["dimension", "subgroup"], {label: classes})
    )
    overall_shares = crosstab.groupBy("dimension", label).agg(
        F.expr("sum(n) / sum(sum(n)) OVER (PARTITION BY dimension) AS overall_share")
    )
    share = F.expr("n / sum(n) OVER (PARTITION BY dimension, subgroup) AS share")
    joined = crosstab.join(F.broadcast(overall_shares), ["dimension", label])
    return joined.select(*crosstab.columns, share, "overall_share")


def audit_table(
    df: DataFrame, ranges: Ranges, categorical_columns: Sequence[str], label: str
) -> DataFrame:
    """Build a long-format data quality report with columns ``(finding, column_name, item, n, pct)``.

    The findings are 'rows', 'duplicates', 'missing', 'out_of_range', 'distinct', 'category' and
    'class'. ``column_name`` and ``item`` are empty strings where they do not apply.
    """
    string_df = df.select(
        *(F.col(name).cast("string") for name in (*categorical_columns, label))
    )
    counts = materialize(
        value_counts(string_df, [*categorical_columns, label]).filter(
            "value IS NOT NULL"
        )
    )
    category_counts = counts.filter(F.col("column_name") != label)
    cardinalities = compute_cardinalities(category_counts).toDF("column_name", "n")
    class_counts = counts.filter(F.col("column_name") == label)
    labelled_total = class_counts.groupBy("column_name").agg(
        F.sum("n").alias("labelled")
    )
    class_pct = divide_and_round(F.col("n") * 100, "labelled", 1)
    totals = materialize(
        df.agg(*_non_missing_counts(df), *_violation_counts(df, ranges))
    )
    missing = _missing_by_column(totals, df)
    findings = {
        "rows": missing.select(F.max("n_rows").alias("n")),
        "duplicates": count_duplicates(df),
        "missing": missing.selectExpr(
            "column_name", "n_missing AS n", "pct_missing AS pct"
        ),
        "out_of_range": _violations_by_rule(totals, ranges),
        "distinct": fill_missing_counts(
            cardinalities, [], {"column_name": categorical_columns}
        ),
        "category": category_counts,
        "class": class_counts.join(
            F.broadcast(labelled_total), "column_name"
        ).withColumn("pct", class_pct),
    }
    return union_tables("finding", findings).selectExpr(
        "finding",
        "coalesce(column_name, '') AS column_name",
        "coalesce(value, '') AS item",
        "n",
        "pct",
    )


def profile_intervals(
    df: DataFrame, keys: Sequence[str], time: ColumnLike, *, count_repeats: bool = True
) -> DataFrame:
    """Profile the sampling intervals of each series. ``time`` is an integer, and gaps use the same unit.

    Returns ``n_times`` (distinct timestamps), ``usual_gap`` (the most frequent gap, smallest on
    ties), ``min_gap``, ``max_gap`` and ``n_irregular`` (gaps that differ from ``usual_gap``).
    With ``count_repeats``, a duplicate timestamp counts as a gap of 0. Null timestamps are ignored.
    """
    time_counts = (
        df.select(*keys, as_column(time).alias("time"))
        .filter("time IS NOT NULL")
        .groupBy(*keys, "time")
        .agg(F.count("*").alias("copies"))
    )
    duplicate_count_sql = "copies - 1" if count_repeats else "0L"
    gap_counts = (
        with_lag(time_counts, keys, ["time"], "time")
        .select(
            *keys,
            F.expr(
                f"stack(2, bigint(time - previous), 1L, 0L, {duplicate_count_sql}) AS (gap, n)"
            ),
        )
        .filter("n > 0")
        .groupBy(*keys, "gap")
        .agg(F.sum("n").alias("n"))
    )
    # The first timestamp of a series has a null gap: include it in n_times but not in the gap statistics.
    non_null_filter = "FILTER (WHERE gap IS NOT NULL)"
    return gap_counts.groupBy(*keys).agg(
        F.expr("sum(IF(gap <=> 0, 0, n)) AS n_times"),
        F.expr(f"min_by(gap, struct(-n, gap)) {non_null_filter} AS usual_gap"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.expr(
            f"coalesce(sum(n) {non_null_filter} - max(n) {non_null_filter}, 0) AS n_irregular"
        ),
    )


def find_near_constant_columns(
    columns: Sequence[str], threshold: float = NEAR_CONSTANT_STDDEV
) -> Column:
    """Return an aggregate listing the columns whose sample standard deviation is below ``threshold``."""
    return F.array_compact(
        F.array(
            *(
                F.when(F.stddev_samp(finite_or_null(name)) < threshold, name)
                for name in columns
            )
        )
    )


def count_rule_violations(rule: Column) -> Column:
    """Return an aggregate counting the rows where ``rule`` is false or null."""
    return F.count_if(~rule.eqNullSafe(True))
