"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage except
the last preserves its input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.credential_formats import generate_example_credentials
from plumbline.llm.decontamination import drop_contaminated
from plumbline.llm.language import LanguageModel, filter_by_language
from plumbline.llm.queries import packing_manifest
from plumbline.llm.secret_scan import SecretScanner, redact_secrets
from plumbline.llm.simhash import drop_near_duplicates
from plumbline.llm.tables import BENCHMARK, read_documents
from plumbline.llm.tasks import limit_arrow_batch_size
from plumbline.sources.outputs import Outputs
from plumbline.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with over 50% probability of being in a language learned from the rows labelled with ``lang``.

    Unlabelled rows are scored the same way as labelled ones. Texts that are null, contain no letters or are
    mostly in another script are dropped. If no row has a ``lang``, every text containing a letter is kept.
    """
    return filter_by_language(docs, LanguageModel.fit(limit_arrow_batch_size(docs)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per group, even if that row is duplicated."""
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap at least half of any benchmark item. Rows with null text are kept."""
    return drop_contaminated(
        limit_arrow_batch_size(docs), read_table(spark, sf_dir, BENCHMARK)
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. No rows are dropped, and null text stays null."""
    return redact_secrets(
        docs,
        SecretScanner.fit(
            limit_arrow_batch_size(docs), generate_example_credentials(spark)
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, treating null text as empty, and assign each chunk a position in a training sequence."""
    return packing_manifest(limit_arrow_batch_size(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under ``output_dir`` (default: a new shared directory) and read back.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.keep(name, stage(spark, docs, sf_dir))
    return docs
