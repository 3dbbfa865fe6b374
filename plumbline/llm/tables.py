"""Corpus table specs and row key helpers for documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.tasks import limit_arrow_batch_size
from plumbline.runtime import broadcast_if_small, repartition_small_scan
from plumbline.sources.schemas import TableSpec
from plumbline.sources.tables import read_table

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    defaults={"lang": "NULL", "source": "NULL", "n_chars": "length(text)"},
    free_text=True,
)
BENCHMARK = TableSpec(
    "benchmark", {"item_id": "bigint", "text": "string"}, free_text=True
)
TOXICITY_LABELS = TableSpec("labels", {"doc_id": "bigint", "toxic": "int"})
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    free_text=True,
)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return limit_arrow_batch_size(
        repartition_small_scan(read_table(spark, source, DOCUMENTS), "doc_id")
    )


def row_key(docs: DataFrame) -> Column:
    """Build a row key that handles null or duplicate ``doc_id`` values. Rows with the same id and text share a key."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def semi_join_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose :func:`row_key` is in the ``key`` column of ``keys_df``, preserving all columns."""
    return _filter_by_key(docs, keys_df, "left_semi")


def anti_join_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose :func:`row_key` is not in the ``key`` column of ``keys_df``, preserving all columns."""
    return _filter_by_key(docs, keys_df, "left_anti")


def _filter_by_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    distinct_keys = broadcast_if_small(keys_df.select("key").distinct())
    return docs.join(distinct_keys, row_key(docs) == distinct_keys["key"], how)
