"""Bounded, deterministic sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1_000
HASH_RANGE = 2**52


def balanced_sample(
    df: DataFrame, label_col: str, sample_key: Column, max_rows: int
) -> DataFrame:
    """Return a class-balanced sample of at most ``max_rows`` distinct labelled rows, in pseudorandom order.

    Rows are sampled by the hash of ``sample_key``, so the result does not depend on partitioning. Duplicates are
    therefore selected together, and are deduplicated so they cannot dominate the sample. A rare class's unused
    quota is redistributed to the other classes.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    class_counts = (
        labelled.groupBy(label_col)
        .count()
        .orderBy("count", label_col)
        .take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, too many for a class label."
        )
    if not class_counts:
        return labelled
    fractions, remaining = [], max_rows
    for i, (label, count) in enumerate(class_counts):
        quota = min(count, remaining / (len(class_counts) - i))
        fractions += [F.lit(label), F.lit(quota / count)]
        remaining -= quota
    is_sampled = (
        F.pmod(F.xxhash64(sample_key), F.lit(HASH_RANGE)) / HASH_RANGE
        < F.create_map(*fractions)[F.col(label_col)]
    )
    return (
        labelled.filter(is_sampled)
        .distinct()
        .orderBy(F.xxhash64(sample_key, F.lit("order")), *df.columns)
        .limit(max_rows)
    )
