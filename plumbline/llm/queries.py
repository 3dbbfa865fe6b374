"""Queries that apply each corpus operator to a full table, given a Spark session and an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import (
    chat,
    decontamination,
    packing,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    toxicity,
)
from plumbline.llm.credential_formats import generate_example_credentials
from plumbline.llm.language import LanguageModel, identify_languages
from plumbline.llm.licences import scan_licences
from plumbline.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    TOXICITY_LABELS,
    read_documents,
)
from plumbline.llm.tokens import default_tokenizer_path, tokenize_and_chunk
from plumbline.sources.tables import read_table

__all__ = [
    "repeated_passages",
    "trimmed_documents",
    "benchmark_contamination",
    "document_languages",
    "document_licences",
    "document_toxicity",
    "document_quality",
    "packed_pieces",
    "training_sequences",
    "chat_perspectives",
    "document_secrets",
    "near_duplicates",
]


def repeated_passages(
    spark: SparkSession, source: str, *, min_length: int = suffix_dedup.MIN_LENGTH
) -> DataFrame:
    """Count the bytes in each document that duplicate a passage of an earlier one, and hash the remaining bytes."""
    return trimmed_documents(spark, source, min_length=min_length).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def trimmed_documents(
    spark: SparkSession, source: str, *, min_length: int = suffix_dedup.MIN_LENGTH
) -> DataFrame:
    """Remove passages that occur in an earlier document, returning the remaining bytes and the removed spans."""
    return suffix_dedup.remove_repeats(
        read_documents(spark, source), min_length=min_length
    )


def benchmark_contamination(
    spark: SparkSession,
    source: str,
    *,
    min_match: int = decontamination.MIN_MATCH,
    min_coverage: float = decontamination.MIN_COVERAGE,
) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest coverage per document."""
    docs = read_documents(spark, source)
    benchmark = read_table(spark, source, BENCHMARK)
    return decontamination.flag_contaminated(
        docs, benchmark, min_match=min_match, min_coverage=min_coverage
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them (``held_out``) from training."""
    docs = read_documents(spark, source)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences declared in each document and the restriction level of the strictest one."""
    return scan_licences(read_documents(spark, source))


def document_toxicity(
    spark: SparkSession, source: str, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train on the labelled documents, then return each document's toxicity flag and per-category probabilities."""
    docs = read_documents(spark, source)
    model = toxicity.fit_on_overall_label(
        docs, read_table(spark, source, TOXICITY_LABELS)
    )
    return toxicity.score_toxicity(docs, model, threshold=threshold)


def document_quality(
    spark: SparkSession,
    source: str,
    *,
    min_probability: float = quality.MIN_PROBABILITY,
) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules' weighted vote."""
    assessed, _ = quality.assess_quality(
        read_table(spark, source, DOCUMENTS), min_probability=min_probability
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def packed_pieces(
    spark: SparkSession, source: str, *, capacity: int = packing.SEQUENCE_LENGTH
) -> DataFrame:
    """Return each document chunk's assigned training sequence and its position in that sequence."""
    return packing_manifest(read_documents(spark, source), capacity)


def training_sequences(
    spark: SparkSession,
    source: str,
    *,
    capacity: int = packing.SEQUENCE_LENGTH,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return the packed sequences with their token ids, using the ``tokenizer`` file or the default tokenizer."""
    docs = read_documents(spark, source)
    chunks = tokenize_and_chunk(
        docs, tokenizer or default_tokenizer_path(), capacity, by_word=not tokenizer
    )
    return packing.assemble_sequences(packing.pack_chunks(chunks, capacity))


def packing_manifest(
    docs: DataFrame, capacity: int = packing.SEQUENCE_LENGTH
) -> DataFrame:
    """Return the packed chunks for the default tokenizer, each with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(docs, default_tokenizer_path(), capacity, by_word=True)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def chat_perspectives(
    spark: SparkSession, source: str, *, max_turns: int = chat.MAX_TURNS
) -> DataFrame:
    """Render every conversation with each participant as the assistant, including the spans to train on."""
    return chat.render_per_participant(
        read_table(spark, source, CONVERSATIONS), max_turns=max_turns
    )


def document_secrets(
    spark: SparkSession,
    source: str,
    *,
    min_odds: float = secret_scan.MIN_LIKELIHOOD_RATIO,
) -> DataFrame:
    """Return each document's secret spans, their counts by kind, and a digest of the full fixed-pattern spans."""
    docs = read_documents(spark, source)
    scanner = secret_scan.SecretScanner.fit(
        docs, generate_example_credentials(spark), min_odds=min_odds
    )
    return secret_scan.scan_secrets(docs, scanner, whole_matches=True).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        F.size(_filter_spans_by_kind(secret_scan.INFERRED))
        .cast("long")
        .alias("n_inferred"),
    )


def near_duplicates(
    spark: SparkSession, source: str, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, source), max_distance=max_distance
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
