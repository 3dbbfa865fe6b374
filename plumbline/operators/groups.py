"""Helpers for grouped data: null-safe and skew joins, unions, top-N and zero-filled counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, constant_array, quoted
from plumbline.runtime import is_small, materialize

NUM_SALT_BUCKETS = 4_096


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with one row per group, using null-safe equality on the join keys."""
    if not keys:
        raise ValueError("Joining groups needs at least one key.")
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(groups.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class SkewJoinLookup:
    """A materialized lookup table for joins where the other side may have skewed keys."""

    def __init__(self, table: DataFrame):
        self.table = materialize(table)
        self._is_small = is_small(self.table)

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like :func:`join_groups`, broadcasting the lookup table if it is small and salting the keys otherwise.

        When salting, lookup rows are replicated only for the salt values that occur for their key.
        """
        if self._is_small:
            return join_groups(rows, F.broadcast(self.table), keys, how)
        salted_rows = rows.withColumn(
            "_salt", F.pmod(F.xxhash64("*"), F.lit(NUM_SALT_BUCKETS))
        )
        salted_lookup = join_groups(
            salted_rows.select(*keys, "_salt").distinct(), self.table, keys
        )
        return join_groups(salted_rows, salted_lookup, [*keys, "_salt"], how).drop(
            "_salt"
        )


def union_tables(source_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending each table's key as ``source_col``. Missing columns are null."""
    tagged = (
        table.select(F.lit(source).alias(source_col), "*")
        for source, table in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based rank. ``order`` must be a total order.

    Spark limits each group to ``n`` rows per task before the shuffle, so this is safe for groups
    of any size.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank) <= n)


def fill_missing_counts(
    counts: DataFrame,
    keys: Sequence[str],
    dimensions: Mapping[str, Sequence[Any]],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Zero-fill a table of counts so that every group has every cell (combination of dimension values).

    ``counts`` must have at most one row per group and cell. ``dimensions`` maps each dimension
    column to its values, and all other non-key columns are counts. ``groups`` lists groups that
    must appear even if they have no rows in ``counts``.
    """
    dtypes = dict(counts.dtypes)
    measures = [name for name in dtypes if name not in (*keys, *dimensions)]
    map_key, map_value = (
        f"struct({', '.join(map(quoted, names))})" for names in (dimensions, measures)
    )
    entries = counts.dropna(subset=list(dimensions)).selectExpr(
        *map(quoted, keys), f"struct({map_key}, {map_value}) AS _entry"
    )
    if groups is not None:
        entries = entries.unionByName(groups.select(*keys), allowMissingColumns=True)
    grid = entries.groupBy(*keys).agg(
        F.expr("map_from_entries(collect_list(_entry)) AS _counted")
    )
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(constant_array(values, dtypes[name])))
    filled_measures = (
        f"coalesce(_cell.{name}, 0) AS {name}" for name in map(quoted, measures)
    )
    grid_counts = grid.selectExpr("*", f"try_element_at(_counted, {map_key}) AS _cell")
    return grid_counts.selectExpr(*map(quoted, (*keys, *dimensions)), *filled_measures)
