"""Timestamp parsing, ordinal encoding and fixed-length sequences for event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, as_column, with_pushdown_barrier
from plumbline.functions.text import trim_whitespace
from plumbline.functions.times import date_form, parse_time
from plumbline.operators.groups import SkewJoinLookup, get_top_n_per_group
from plumbline.operators.ordering import with_position


def with_parsed_timestamp(
    events: DataFrame, input_column: str, output_column: str = "ts"
) -> DataFrame:
    """Parse manually entered timestamps into ``output_column`` (null if invalid) and add the detected ``date_form``."""
    return (
        events.withColumn("_typed", trim_whitespace(input_column))
        .withColumn("date_form", date_form("_typed"))
        .withColumn(
            output_column, with_pushdown_barrier(parse_time("_typed", "date_form"))
        )
        .drop("_typed")
    )


def fit_ordinal_codes(
    events: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign zero-based codes to each string column's values by first appearance in ``order_by`` order.

    Null gets its own code. Returns ``(column_name, value, code, n_codes)``.
    """
    first_seen = (
        events.unpivot(list(order_by), list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.min(F.struct(*order_by)).alias("first_seen"))
    )
    ranked = with_position(first_seen, ["column_name"], ["first_seen"])
    return ranked.selectExpr(
        "column_name", "value", "position - 1 AS code", "group_size AS n_codes"
    )


def with_ordinal_codes(
    events: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` and the cardinality ``<column>_codes``. Both are null for unseen values."""
    for name in columns:
        column_codes = codes.filter(F.col("column_name") == name).select(
            "value", "code", "n_codes"
        )
        events = SkewJoinLookup(
            column_codes.toDF(name, f"{name}_code", f"{name}_codes")
        ).join(events, [name], "left")
    return events


def get_latest_events(
    events: DataFrame, entity_key: str, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` events per entity, ranked by ``recency`` (1 is the most recent)."""
    return get_top_n_per_group(
        events, [entity_key], [F.desc(name) for name in order_by], limit, "recency"
    )


def padded_sequence(features: Sequence[ColumnLike], length: int) -> Column:
    """Aggregate ``features`` from :func:`get_latest_events` into a sequence, oldest first, left-padded with zeros."""
    values = F.array(
        *(as_column(feature).cast("double") for feature in features)
    ).alias("step")
    steps = F.sort_array(F.collect_list(F.struct("recency", values)), asc=False)["step"]
    padding = F.array_repeat(
        F.array_repeat(F.lit(0.0), len(features)), (length - F.count("*")).cast("int")
    )
    return F.concat(padding, steps)
