"""Detect documents that contain benchmark items, even if the items' sentences are reordered or scattered.

A *seed* is the hash of an n-gram of ``min_match`` words. Documents and items are joined on their seeds,
and each pair that could reach the threshold is scored by greedy string tiling. No text is shuffled:
document seeds are pruned map-side with a Bloom filter of the benchmark's seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.arrays import (
    list_column,
    mix64,
    sizes_to_offsets,
    ranges,
    iter_row_slices,
    hash_words,
)
from plumbline.llm.tables import row_key, anti_join_by_row_key
from plumbline.llm.tiling import greedy_tiles
from plumbline.operators.groups import SkewJoinLookup
from plumbline.runtime import materialize

MIN_MATCH = 5
MIN_COVERAGE = 0.5
# Cap the Bloom filter at 32 MB. Saturation raises the false positive rate but never causes false negatives.
MAX_BLOOM_WORDS = 1 << 22
BLOOM_WORDS_PER_NGRAM = 4
BLOOM_BIT_SHIFTS = (46, 52, 58)
TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find document-item pairs where tiles of ``min_match`` or more words cover at least ``min_coverage`` of the item.

    Returns the document's row ``key``, ``item_id``, ``coverage`` and ``tiles`` (with zero-based word offsets).
    Case and punctuation are ignored. Items with identical words are deduplicated, keeping the smallest id.
    On either side, null texts and texts shorter than ``min_match`` words never match.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    items = SkewJoinLookup(_hash_benchmark_items(benchmark, min_match))
    item_ngrams = SkewJoinLookup(
        _index_item_ngrams(items.table, min_match, min_coverage)
    )
    doc_ngrams = materialize(
        _index_document_ngrams(docs, _build_bloom_filter(item_ngrams.table), min_match)
    )
    probes = SkewJoinLookup(item_ngrams.table.filter("is_probe").select("seed", "item"))
    candidates = (
        probes.join(doc_ngrams.select("key", "seed"), ["seed"])
        .select("key", "item")
        .distinct()
    )
    shared_ngrams = (
        item_ngrams.join(candidates, ["item"])
        .join(doc_ngrams, ["key", "seed"])
        .groupBy("key", "item")
        .agg(F.collect_list(F.struct("item_start", "doc_starts")).alias("shared"))
    )

    @F.arrow_udf(TILES_SCHEMA)
    def compute_tiles(words: pa.Array, ngrams: pa.Array) -> pa.Array:
        tiles = [
            _find_tiles(*pair, min_match)
            for pair in zip(words.to_pylist(), ngrams.to_pylist())
        ]
        return pa.array(
            tiles,
            pa.list_(
                pa.struct(
                    dict.fromkeys(("item_start", "doc_start", "length"), pa.int32())
                )
            ),
        )

    tiled = items.join(shared_ngrams, ["item"]).withColumn(
        "tiles", compute_tiles.asNondeterministic()("words", "shared")
    )
    coverage = F.aggregate(
        "tiles.length", F.lit(0), lambda total, length: total + length
    ) / F.size("words")
    return tiled.select("key", "item_id", coverage.alias("coverage"), "tiles").filter(
        F.col("coverage") >= min_coverage
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match's ``item_id`` and ``coverage`` for each row.

    ``settings`` are passed to :func:`find_overlaps`. Clean documents get a null item and coverage 0. Coverage
    ties are broken by the smallest item id. Rows with a null or duplicate id are evaluated on their own
    text. Other columns are ignored; an empty benchmark flags nothing.
    """
    overlap_summary = (
        find_overlaps(docs, benchmark, **settings)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
                "item_id"
            ),
            F.max("coverage").alias("coverage"),
        )
    )
    return (
        docs.select(row_key(docs).alias("key"))
        .join(overlap_summary, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            F.zeroifnull("coverage").alias("coverage"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    return anti_join_by_row_key(docs, find_overlaps(docs, benchmark, **settings))


def _hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each row's n-gram hashes, in order, and the row offsets into it."""
    hashes = np.zeros(max(len(words) - min_match + 1, 0), np.uint64)
    for step in range(min_match):
        hashes = mix64(hashes ^ words[step : step + len(hashes)])
    counts = np.maximum(np.diff(offsets) - min_match + 1, 0)
    return hashes[ranges(offsets[:-1], counts)].view(np.int64), sizes_to_offsets(counts)


def _hash_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                words, offsets = hash_words(batch["text"][row_slice])
                columns = [
                    list_column(words.view(np.int64), offsets),
                    list_column(*_hash_ngrams(words, offsets, min_match)),
                ]
                yield pa.record_batch(
                    [batch["item_id"][row_slice], *columns],
                    ["item_id", "words", "seeds"],
                )

    return (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .mapInArrow(hash_batches, "item_id long, words array<long>, seeds array<long>")
        .filter("size(seeds) > 0")
        .groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _index_item_ngrams(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's distinct n-grams, their first position, and whether they are used to generate candidates.

    An item's most frequent n-grams, such as boilerplate that opens every question, are excluded from candidate
    generation as long as their combined coverage is below the threshold. This loses no matches, and
    prevents boilerplate from joining every document that contains it to every item.
    """
    ngrams = items.select("item", F.posexplode("seeds").alias("item_start", "seed"))
    with_counts = SkewJoinLookup(
        ngrams.groupBy("seed").agg(F.count("*").alias("uses"))
    ).join(ngrams, ["seed"])
    max_count_per_word = f"""transform(sequence(1, size(uses) + {min_match - 1}), word ->
        array_max(slice(uses, greatest(word - {min_match - 1}, 1), least(word, {min_match}))))"""
    frequency_cutoffs = (
        with_counts.groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_start", "uses")))["uses"].alias(
                "uses"
            )
        )
        .select(
            "item", F.sort_array(F.expr(max_count_per_word), asc=False).alias("levels")
        )
        .select(
            "item",
            F.get(
                "levels", F.ceil(F.size("levels") * min_coverage - 1e-9).cast("int") - 1
            ).alias("bar"),
        )
    )
    return (
        with_counts.join(frequency_cutoffs, "item")
        .groupBy("item", "seed")
        .agg(
            F.min("item_start").alias("item_start"),
            F.bool_or(F.col("uses") <= F.col("bar")).alias("is_probe"),
        )
    )


def _build_bloom_filter(item_ngrams: DataFrame) -> np.ndarray:
    size = min(
        1 << (BLOOM_WORDS_PER_NGRAM * item_ngrams.count()).bit_length(), MAX_BLOOM_WORDS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in BLOOM_BIT_SHIFTS
    )
    masks = (
        item_ngrams.groupBy(F.expr(f"seed & {size - 1} AS word"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bloom_words = np.zeros(size, np.int64)
    bloom_words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bloom_words


def _index_document_ngrams(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return each document's n-grams that pass the Bloom filter, with all their start positions."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_words = broadcast_filter.value
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                hashes, offsets = _hash_ngrams(
                    *hash_words(batch["text"][row_slice]), min_match
                )
                masks = np.bitwise_or.reduce(
                    [1 << (hashes >> shift & 63) for shift in BLOOM_BIT_SHIFTS]
                )
                hits = np.flatnonzero(
                    bloom_words[hashes & len(bloom_words) - 1] & masks == masks
                )
                rows = np.searchsorted(offsets, hits, "right") - 1
                keys = batch["key"][row_slice].take(rows)
                yield pa.record_batch(
                    {"key": keys, "seed": hashes[hits], "start": hits - offsets[rows]}
                )

    return (
        docs.select(row_key(docs).alias("key"), "text")
        .mapInArrow(
            filter_ngrams,
            "key struct<doc_id: long, text_hash: long>, seed long, start long",
        )
        .groupBy("key", "seed")
        .agg(F.collect_set("start").alias("doc_starts"))
    )


def _find_tiles(
    item_words: list[int], shared_ngrams: list[dict], min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item against the document words covered by shared n-grams, since tiles cannot occur elsewhere."""
    word_by_position = {
        start + step: item_words[ngram["item_start"] + step]
        for ngram in shared_ngrams
        for start in ngram["doc_starts"]
        for step in range(min_match)
    }
    positions = sorted(
        word_by_position.keys() | {position + 1 for position in word_by_position}
    )
    tiles = greedy_tiles(
        item_words,
        [word_by_position.get(position) for position in positions],
        min_match,
    )
    return [
        (tile.pattern_start, positions[tile.text_start], tile.length)
        for tile in sorted(tiles)
    ]
