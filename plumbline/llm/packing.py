"""Pack document chunks into training sequences using best-fit decreasing bin packing.

Packing is global rather than per partition: Spark counts the chunks by length, a plan is built from
that histogram, and each chunk is assigned a slot based on its rank among chunks of the same length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.best_fit import Placement, plan_best_fit
from plumbline.operators.groups import SkewJoinLookup
from plumbline.operators.ordering import with_position
from plumbline.runtime import materialize, create_local_df

SEQUENCE_LENGTH = 2048


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Ties in length are broken by the other columns,
    so the result does not depend on partitioning, and duplicate rows each get their own slot. Existing columns
    with either output name are replaced. Raises ``ValueError`` if any length is null or out of range.
    """
    input_df = chunks.drop("sequence_id", "offset")
    rows = materialize(
        input_df.select(
            F.col("length").cast("long").alias("length"), F.struct("*").alias("row")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = SkewJoinLookup(
        create_local_df(chunks.sparkSession, plan_best_fit(counts, capacity), schema)
    )
    assignments = (
        plan.join(with_position(rows, ["length"], ["row"]), ["length"])
        .withColumn("place", F.col("position") - 1 - F.col("first_rank"))
        .filter("place >= 0 AND place < per_bin * n_bins")
    )
    return assignments.selectExpr(
        "row.*",
        "first_bin + place DIV per_bin AS sequence_id",
        "first_offset + place % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``n_tokens``, and ``segments`` for attention masks."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), chunks.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            # Casting binary to string and back preserves the bytes exactly.
            F.array_join(F.col("parts.ids").cast("array<string>"), "")
            .cast("binary")
            .alias("ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias(
                "segments"
            ),
        )
    )
