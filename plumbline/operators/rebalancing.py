"""Class rebalancing for training sets. All sampling is deterministic, using seeded hashes of ids."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.categories import is_valid_label, map_values
from plumbline.functions.numbers import seeded_hash, seeded_uniform
from plumbline.models.classes import ClassCounts
from plumbline.operators.matching import EUCLIDEAN, Search
from plumbline.operators.ordering import with_position
from plumbline.operators.similarity import nearest
from plumbline.operators.splits import SEED
from plumbline.runtime import materialize

# Above this many copies of a row, replication is distributed across tasks.
COPIES_PER_TASK = 1_000


def oversample_positives(df: DataFrame, label: str) -> DataFrame:
    """Append ``max(1, negatives // positives - 1)`` copies of every row labelled 1.

    ``copy_no`` is 0 for the original rows and numbers the copies from 1.
    """
    class_sizes = ClassCounts.of(df, label).rows
    extra_copies = (
        max(1, class_sizes.get(0, 0) // class_sizes[1] - 1) if 1 in class_sizes else 0
    )
    with_copy_counts = df.withColumn(
        "_copies", F.when(F.col(label) == 1, extra_copies + 1).otherwise(1)
    )
    return repeat_rows(
        with_copy_counts, "_copies", spread_out=extra_copies > COPIES_PER_TASK
    ).drop("_copies")


def repeat_rows(
    df: DataFrame, count_column: str, *, spread_out: bool = True
) -> DataFrame:
    """Repeat each row the number of times given by ``count_column``, adding a zero-based ``copy_no``.

    With ``spread_out``, copies are generated in chunks that are rebalanced across tasks.
    """
    max_index = F.col(count_column) - 1
    chunks = df.filter(max_index >= 0).withColumn(
        "_run", F.explode(F.sequence(F.lit(0), max_index, F.lit(COPIES_PER_TASK)))
    )
    indices = F.sequence(
        "_run", F.least(F.col("_run") + (COPIES_PER_TASK - 1), max_index)
    )
    return (
        (chunks.hint("rebalance") if spread_out else chunks)
        .withColumn("copy_no", F.explode(indices))
        .drop("_run")
    )


def sample_class_balanced(
    df: DataFrame, row_id: str, label: str, classes: Sequence[Any], seed: int = SEED
) -> DataFrame:
    """Draw a class-balanced sample with replacement, equal in size to the labelled input.

    Each draw picks a class uniformly, then one of its rows. Returns every labelled id with ``copies``,
    the number of times it was sampled, and its balanced ``weight``, the expected value of ``copies``.
    """
    labelled = with_position(
        df.filter(is_valid_label(label, classes)).select(row_id, label),
        [label],
        [row_id],
    )
    counts = ClassCounts.of(labelled, label, classes)
    if not counts.rows:
        return labelled.select(
            row_id, label, counts.weight().alias("weight"), F.lit(0).alias("copies")
        )
    sampled_class = F.get(
        F.lit(list(counts.rows)),
        F.pmod(seeded_hash(seed, "id"), len(counts.rows)).cast("int"),
    )
    sample_counts = (
        df.sparkSession.range(counts.total)
        .select("id", sampled_class.alias(label))
        .groupBy(
            label,
            (
                F.pmod(seeded_hash(seed, "id", label), map_values(label, counts.rows))
                + 1
            ).alias("position"),
        )
        .agg(F.count("*").cast("int").alias("copies"))
    )
    return labelled.join(sample_counts, [label, "position"], "left").select(
        row_id,
        label,
        counts.weight().alias("weight"),
        F.zeroifnull("copies").alias("copies"),
    )


def generate_smote_samples(
    vectors: DataFrame, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Generate synthetic minority samples to balance two classes using SMOTE (Chawla et al., 2002).

    ``vectors`` has columns ``(id, label, vector)``. Each new ``vector`` is interpolated at a random
    fraction ``gap`` between a random minority row and one of its ``k`` exact nearest minority
    neighbours. The neighbour search runs only for the sampled rows.
    """
    spark = vectors.sparkSession
    class_sizes = ClassCounts.of(vectors).rows
    (n_minority, minority_label), (n_majority, _) = sorted(
        (class_sizes.get(label, 0), label) for label in (0, 1)
    )
    minority = materialize(
        vectors.filter(F.col("label") == minority_label).select("id", "vector")
    )
    draws = spark.range(1, n_majority - n_minority + 1 if n_minority > 1 else 1).select(
        F.col("id").alias("synthetic_no"),
        (F.pmod(seeded_hash(seed, "id", F.lit("base")), max(n_minority, 1)) + 1).alias(
            "position"
        ),
        (
            F.pmod(
                seeded_hash(seed, "id", F.lit("neighbour")),
                max(min(k, n_minority - 1), 1),
            )
            + 1
        ).alias("rank"),
        seeded_uniform(seed, "id", F.lit("gap")).alias("gap"),
    )
    samples = materialize(
        draws.join(with_position(minority.select("id"), [], ["id"]), "position")
    )
    base_vectors = minority.join(samples, "id", "left_semi")
    neighbours = nearest(
        base_vectors, minority, Search(k, exclude_self=True, metric=EUCLIDEAN)
    )
    return (
        samples.join(neighbours, ["id", "rank"])
        .join(minority.toDF("id", "base"), "id")
        .join(minority.toDF("match_id", "neighbour"), "match_id")
        .selectExpr(
            "synthetic_no",
            f"{minority_label} AS label",
            "id AS base_id",
            "match_id AS neighbour_id",
            "gap",
            "zip_with(base, neighbour, (a, b) -> a + gap * (double(b) - a)) AS vector",
        )
    )
