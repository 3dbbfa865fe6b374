"""Row previews and samples of large tables without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numbers import seeded_hash
from plumbline.operators.splits import SEED


def get_head_and_tail(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows, sorting nulls last. ``order`` must be a total order.

    ``preview`` is 'head' or 'tail', and ``position`` is the 1-based row number in the full ordering.
    """

    def take_rows(name: str, ordering: list[Column]) -> DataFrame:
        row_number = F.row_number().over(Window.orderBy(*ordering)).cast("bigint")
        return (
            df.orderBy(*ordering)
            .limit(n)
            .select(F.lit(name).alias("preview"), row_number.alias("position"), "*")
        )

    head = take_rows("head", [F.asc_nulls_last(name) for name in order])
    tail = take_rows("tail", [F.desc_nulls_first(name) for name in order])
    position_from_start = df.agg(F.count("*")).scalar() + 1 - F.col("position")
    return head.unionByName(tail.withColumn("position", position_from_start))


def sample_deterministically(
    df: DataFrame, id_col: str, n: int, seed: int = SEED
) -> DataFrame:
    """Return a random sample of ``n`` rows that depends only on the seed and the unique row IDs."""
    return df.orderBy(seeded_hash(seed, id_col), id_col).limit(n)
