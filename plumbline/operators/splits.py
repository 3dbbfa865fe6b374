"""Train, validation and test splits with exact sizes.

Whole-table splits compute their boundaries from the ids alone. Each boundary is then applied as
a simple comparison, so the wide rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plumbline.functions.categories import BINARY_LABELS, is_valid_label
from plumbline.functions.columns import ColumnLike, as_column
from plumbline.functions.numbers import ceil_fraction, floor_fraction, seeded_hash
from plumbline.operators.ordering import with_position

SEED = 42
# 65,536 buckets: about 15 million rows per bucket for a class with a trillion rows.
BUCKET_BITS = 16


def split_by_position(
    position: ColumnLike, size: ColumnLike, train: float = 0.8, validation: float = 0.0
) -> Column:
    """Split ``size`` rows chronologically by their one-based ``position``.

    The first ``floor(train * size)`` rows are for training and the rest are 'test'. Of the training
    rows, the last ``validation`` fraction (rounded up) is 'validation' and the rest are 'train'.
    """
    position = as_column(position)
    n_train_val = floor_fraction(size, train)
    split = F.when(position > n_train_val, "test")
    if validation:
        split = split.when(
            position > n_train_val - ceil_fraction(n_train_val, validation),
            "validation",
        )
    return split.otherwise("train")


def ordered_split(
    df: DataFrame,
    row_id: str,
    label: str,
    classes: Sequence[Any] = BINARY_LABELS,
    *,
    train: float = 0.8,
    rest: str = "test",
) -> DataFrame:
    """Add a ``split`` column marking the first ``train`` fraction of labelled rows, by unique id, as 'train'.

    The remaining labelled rows are marked ``rest``. Rows whose label is not in ``classes`` are 'new'.
    """
    is_labelled = is_valid_label(label, classes).eqNullSafe(True)
    ranked = with_position(df.filter(is_labelled).select(row_id), [], [row_id])
    boundary_rows = ranked.filter(
        F.col("position") == floor_fraction("group_size", train)
    ).collect()
    is_train = (
        F.col(row_id) <= boundary_rows[0][row_id] if boundary_rows else F.lit(False)
    )
    return df.withColumn(
        "split", F.when(~is_labelled, "new").when(is_train, "train").otherwise(rest)
    )


def stratified_split(
    df: DataFrame,
    row_id: str,
    label: str,
    classes: Sequence[Any] = BINARY_LABELS,
    *,
    test: float = 0.2,
    validation: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add a seeded random ``split`` that preserves class proportions, and the class size as ``class_rows``.

    Within each class, the ``test`` fraction is 'test' and the ``validation`` fraction of the
    remainder is 'validation', both rounded up; the rest is 'train'. Rows whose label is not in
    ``classes`` are 'new'. The assignment depends only on the seed and the unique ids.
    """
    row_hash = seeded_hash(seed, row_id)
    hashed_ids = (
        df.filter(is_valid_label(label, classes))
        .select(label, row_hash, row_id)
        .toDF("label", "draw", "id")
    )
    split = F.when(~is_valid_label(label, classes).eqNullSafe(True), "new")
    class_rows = F.when(F.lit(False), F.lit(0).cast("bigint"))
    for boundary in sorted(
        _find_split_boundaries(hashed_ids, test, validation),
        key=lambda row: row.split != "test",
    ):
        in_class = F.col(label) == boundary.label
        within_boundary = (row_hash < boundary.draw) | (
            (row_hash == boundary.draw) & (F.col(row_id) <= boundary.id)
        )
        split = split.when(in_class & within_boundary, boundary.split)
        class_rows = class_rows.when(in_class, boundary.class_rows)
    return df.withColumns({"split": split.otherwise("train"), "class_rows": class_rows})


def _find_split_boundaries(
    hashed_ids: DataFrame, test: float, validation: float
) -> list[Row]:
    """Find the last 'test' row and last 'validation' row of each class in hash order.

    Hashes are uniformly distributed, so counting them by their leading bits locates the small
    bucket containing each boundary. Only those buckets are sorted.
    """
    bucketed = hashed_ids.withColumn("bucket", F.shiftright("draw", 64 - BUCKET_BITS))
    bucket_sizes = bucketed.groupBy("label", "bucket").agg(F.count("*").alias("n"))
    n_test = ceil_fraction("class_rows", test)
    boundary_buckets = (  # At most two per class, so safe to broadcast.
        bucket_sizes.selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY label ORDER BY bucket) - n AS earlier",
            "sum(n) OVER (PARTITION BY label) AS class_rows",
        )
        .withColumns(
            {
                "test": n_test,
                "validation": n_test
                + ceil_fraction(F.col("class_rows") - n_test, validation),
            }
        )
        .unpivot(
            [*bucket_sizes.columns, "earlier", "class_rows"],
            ["test", "validation"],
            "split",
            "position",
        )
        .filter("position - earlier BETWEEN 1 AND n")
    )
    return (
        bucketed.join(F.broadcast(boundary_buckets), ["label", "bucket"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY label, split ORDER BY draw, id) AS place",
        )
        .filter("earlier + place = position")
        .collect()
    )
