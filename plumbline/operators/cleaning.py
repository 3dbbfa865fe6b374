"""Data cleaning for model input: deduplication, validation, imputation and categorical encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.categories import encode_by_first_letter, is_valid_label
from plumbline.functions.columns import quoted
from plumbline.functions.numbers import parse_decimal
from plumbline.operators.distributions import (
    compute_percentiles,
    compute_cumulative_counts,
)
from plumbline.operators.profiling import (
    Ranges,
    is_out_of_range,
    nullify_non_finite,
    value_counts,
)
from plumbline.runtime import materialize, run_concurrently, create_local_df
from plumbline.sources.tables import require_columns

UNKNOWN_CODE = -1


def coerce_numbers(df: DataFrame, numeric_text: Sequence[str] = ()) -> DataFrame:
    """Parse the ``numeric_text`` columns as doubles, and replace every NaN and infinity with null."""
    require_columns(df, numeric_text)
    return df.withColumns(
        nullify_non_finite(df) | {name: parse_decimal(name) for name in numeric_text}
    )


def null_out_of_range(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Replace values outside their column's range with null. Bounds are inclusive."""
    require_columns(df, ranges)
    return df.withColumns(
        {name: F.when(~is_out_of_range(name, ranges), F.col(name)) for name in ranges}
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, count_col: str | None = None
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key, optionally adding the key's row count as ``count_col``.

    ``order_col`` must be unique. Uses an aggregation rather than a window, so duplicates are combined
    before the shuffle and streaming DataFrames are supported.
    """
    value_cols = [quoted(name) for name in df.columns if name not in (*keys, order_col)]
    return df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col),
        *(
            F.expr(f"min_by({name}, {quoted(order_col)}) AS {name}")
            for name in value_cols
        ),
        *([F.count("*").alias(count_col)] if count_col else []),
    )


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each numeric column, omitting all-null columns."""
    if not columns:
        return {}
    keys = ["column_name"]
    cumulative_counts = compute_cumulative_counts(
        df.unpivot([], list(columns), "column_name", "value"), keys, "value"
    )
    return {
        row.column_name: row.value
        for row in compute_percentiles(cumulative_counts, keys, [50]).collect()
    }


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Compute the mode of each string column, omitting all-null columns. Ties go to the smallest value."""
    if not columns:
        return {}
    counts = value_counts(df, columns).filter("value IS NOT NULL")
    return dict(
        counts.groupBy("column_name")
        .agg(F.expr("min_by(value, struct(-n, value))"))
        .collect()
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Impute nulls with fitted values. A float fill value widens an integer column to double."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def assert_no_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add a lazy check that fails any job reading a null from these columns, without an extra scan."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"A null remains in {name}"))
            for name in columns or df.columns
        }
    )


@dataclass(frozen=True)
class CleaningRules:
    """Column-level configuration for :func:`clean_table`.

    ``medians`` and ``modes`` list the columns to impute with each statistic; ``initials`` encodes
    free-text categories by their first letter.
    """

    label: str
    numeric_text: Sequence[str] = ()
    ranges: Ranges = field(default_factory=dict)
    medians: Sequence[str] = ()
    modes: Sequence[str] = ()
    initials: Mapping[str, Mapping[str, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class CleanedTable:
    """The result of :func:`clean_table`: the cleaned rows and the inputs to the cleaning log."""

    rows: DataFrame
    fills: Mapping[str, Any]
    rules: CleaningRules
    raw: DataFrame
    distinct: DataFrame

    def log(self) -> DataFrame:
        """Return the number of rows dropped or values changed, and any fill value, per step and column."""
        rules = self.rules

        def needs_imputation(name: str) -> Column:
            return (
                F.isnull(name) | is_out_of_range(name, rules.ranges)
                if name in rules.ranges
                else F.isnull(name)
            )

        steps = [
            *(
                ("null_out_of_range", name, is_out_of_range(name, rules.ranges), None)
                for name in rules.ranges
            ),
            *(
                ("fill_median", name, needs_imputation(name), self.fills.get(name))
                for name in rules.medians
            ),
            *(
                ("fill_mode", name, needs_imputation(name), self.fills.get(name))
                for name in rules.modes
            ),
            *(
                (
                    "code_unknown",
                    name,
                    encode_by_first_letter(name, codes, UNKNOWN_CODE) == UNKNOWN_CODE,
                    UNKNOWN_CODE,
                )
                for name, codes in rules.initials.items()
            ),
            (
                "drop_invalid_label",
                rules.label,
                ~is_valid_label(rules.label).eqNullSafe(True),
                None,
            ),
        ]
        distinct_count, *affected_counts = self.distinct.agg(
            F.count("*"), *(F.count_if(condition) for _, _, condition, _ in steps)
        ).first()
        entries = [
            ("drop_repeated_rows", None, self.raw.count() - distinct_count, None)
        ]
        for (step, name, _, fill_value), count in zip(steps, affected_counts):
            entries.append(
                (step, name, count, None if fill_value is None else str(fill_value))
            )
        return create_local_df(
            self.raw.sparkSession,
            [(step_no, *entry) for step_no, entry in enumerate(entries, 1)],
            "step_no int, step string, column_name string, n_affected bigint, fill_value string",
        )


def clean_table(raw_df: DataFrame, rules: CleaningRules) -> CleanedTable:
    """Deduplicate rows, nullify out-of-range values, impute nulls, encode categories and drop invalid labels.

    The steps run in that order, so rows with an invalid label still contribute to medians and modes.
    Raises ``ValueError`` if a column that needs imputation has no non-null values.
    """
    require_columns(
        raw_df,
        [rules.label, *rules.ranges, *rules.medians, *rules.modes, *rules.initials],
    )
    distinct_df = materialize(coerce_numbers(raw_df.distinct(), rules.numeric_text))
    in_range_df = null_out_of_range(distinct_df, rules.ranges)
    medians, modes = run_concurrently(
        raw_df.sparkSession,
        lambda: fit_medians(in_range_df, rules.medians),
        lambda: fit_modes(in_range_df, rules.modes),
    )
    fill_values = medians | modes
    labelled_df = distinct_df.filter(is_valid_label(rules.label))
    all_null_cols = [
        name for name in (*rules.medians, *rules.modes) if name not in fill_values
    ]
    if all_null_cols and not labelled_df.isEmpty():
        raise ValueError(
            f"Nulls would remain: no value to fill from in {', '.join(all_null_cols)}"
        )
    cleaned_df = assert_no_nulls(
        apply_cleaning_rules(labelled_df, rules, fill_values),
        raw_df.drop(rules.label).columns,
    )
    return CleanedTable(cleaned_df, fill_values, rules, raw_df, distinct_df)


def apply_cleaning_rules(
    parsed_df: DataFrame, rules: CleaningRules, fill_values: Mapping[str, Any]
) -> DataFrame:
    """Apply the row-level steps of :func:`clean_table` to the output of :func:`coerce_numbers`."""
    widened_df = parsed_df.withColumns(
        {name: F.col(name).cast("double") for name in rules.medians}
    )
    imputed_df = fill_missing(null_out_of_range(widened_df, rules.ranges), fill_values)
    return imputed_df.withColumns(
        {
            name: encode_by_first_letter(name, codes, UNKNOWN_CODE)
            for name, codes in rules.initials.items()
        }
    )


def get_logged_fill_values(log_df: DataFrame) -> dict[str, Any]:
    """Extract the medians and modes from a cleaning log, for imputing new rows."""
    parsers = {"fill_median": float, "fill_mode": str}
    return {
        row.column_name: parsers[row.step](row.fill_value)
        for row in log_df.collect()
        if row.step in parsers
    }
