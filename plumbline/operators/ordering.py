"""Ordered window operations that scale to groups of any size.

A window sorts each group in one task, which fails on heavily skewed data. These operators
range-partition on both the keys and the sort order, so a large group spans many partitions
(identified by ``_slice``). They compute within each partition and carry only one summary row
from one partition to the next.

``order`` must be a total order within each group. The partitions are checkpointed, so calling an
operator triggers Spark jobs, and a retried task sees the same rows in the same partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike
from plumbline.functions.windows import unbounded_window
from plumbline.operators.groups import join_groups
from plumbline.runtime import materialize


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    partitioned = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *keys,
            "_slice",
            (_sum_preceding("_rows", group_window) - F.col("_first") + 1).alias(
                "_offset"
            ),
            F.sum("_rows").over(unbounded_window(group_window)).alias("group_size"),
        )
    )
    # Without keys there is one offset per partition, so broadcast; with keys the planner decides by size.
    joined = join_groups(
        partitioned, offsets if keys else F.broadcast(offsets), [*keys, "_slice"]
    )
    return joined.select(
        *df.columns, F.expr("_serial + _offset AS position"), "group_size"
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums up to and including each row, and each group's totals.

    ``sums`` maps each output column name to the column to sum; the group's total is added as
    ``<name>_total``.
    """
    partitioned = _partition_by_range(df, keys, order)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.sum(source).alias(name) for name, source in sums.items()))
        .select(
            *keys,
            "_slice",
            F.count("*").over(unbounded_window(group_window)).alias("_slices"),
            *(
                _sum_preceding(name, group_window).alias(f"_before_{name}")
                for name in sums
            ),
            *(
                F.sum(name).over(unbounded_window(group_window)).alias(f"_total_{name}")
                for name in sums
            ),
        )
        .filter("_slices > 1")
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exprs = []
    for name, source in sums.items():
        exprs.append(
            (
                F.zeroifnull(f"_before_{name}") + F.sum(source).over(running_window)
            ).alias(name)
        )
        exprs.append(
            F.coalesce(
                f"_total_{name}", F.sum(source).over(unbounded_window(window))
            ).alias(f"{name}_total")
        )
    return _join_partition_carryover(partitioned, carryover, keys).select(
        *df.columns, *exprs
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``: ``value_col`` from the group's preceding row in ascending order, or null for the first row."""
    partitioned = _partition_by_range(df, keys, order)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = (
        partitioned.groupBy(*keys, "_slice")
        .agg(
            F.max_by(
                value_col, order[0] if len(order) == 1 else F.struct(*order)
            ).alias("_last")
        )
        .select(*keys, "_slice", F.lag("_last").over(group_window).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    previous = F.when(F.row_number().over(window) == 1, F.col("_carried")).otherwise(
        F.lag(value_col).over(window)
    )
    return _join_partition_carryover(partitioned, carryover, keys).select(
        *df.columns, previous.alias("previous")
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], value_col: str
) -> DataFrame:
    """Add ``earlier_max``: the maximum ``value_col`` over the group's preceding rows, or null if there are none."""
    partitioned = _partition_by_range(df, keys, order)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.max(value_col).alias("_largest"))
        .select(
            *keys,
            "_slice",
            F.max("_largest").over(_preceding_rows(group_window)).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    earlier_max = F.greatest("_carried", F.max(value_col).over(_preceding_rows(window)))
    return _join_partition_carryover(partitioned, carryover, keys).select(
        *df.columns, earlier_max.alias("earlier_max")
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    return F.zeroifnull(F.sum(column).over(_preceding_rows(window)))


def _join_partition_carryover(
    partitioned: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    joined = join_groups(partitioned, F.broadcast(carryover), [*keys, "_slice"], "left")
    # Hash partitioning would put several full range partitions into one task.
    return joined.repartitionById(max(partitioned.rdd.getNumPartitions(), 1), "_slice")
