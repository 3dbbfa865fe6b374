"""Remove passages that already occur in an earlier document, using prefix-doubling suffix sorting.

Suffixes are first ranked by their leading eight bytes. Each pass pairs the rank at a position with the
rank at a later offset, sorts the pairs across the cluster and re-ranks them, doubling the sorted prefix
length (Manber and Myers, 1993). Suffixes with a unique rank are discarded (Dementiev et al., 2008).
Iteration stops when all ranks are unique or the prefix reaches the minimum duplicate length, at which
point tied suffixes share that prefix. Ranks are derived from the raw bytes, never from a hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.arrays import (
    dense_ranks,
    list_column,
    sizes_to_offsets,
    ranges,
    sort_and_group,
    find_true_runs,
)
from plumbline.llm.scratch import ScratchDirectory
from plumbline.llm.shared_passages import find_shared_passages
from plumbline.llm.tables import row_key
from plumbline.llm.text_blocks import (
    BLOCK_BYTES,
    MAX_DOC_ID,
    Block,
    TextBlocks,
    entries,
)
from plumbline.runtime import materialize

MIN_LENGTH = 50
INITIAL_PREFIX_LENGTH = 8
DUPLICATE_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"


def remove_repeats(
    docs: DataFrame, *, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed spans, as
    ``start`` and exclusive ``end``) and ``kept``, the remaining bytes. A span may split a multi-byte character.
    Duplicates are detected on the original input, and repeats within a single document are retained.

    Null text is treated as empty, and a null id as the largest id. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Other columns are ignored, and empty input
    gives empty output. ``block_bytes`` limits how much text a task sorts at once, regardless of document length.
    """
    if min_length < 2 * INITIAL_PREFIX_LENGTH:
        raise ValueError(f"min_length must be at least {2 * INITIAL_PREFIX_LENGTH}.")
    texts = docs.select(
        row_key(docs).alias("key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    spans = _find_spans_to_remove(texts, min_length, block_bytes)
    return texts.join(spans.hint("shuffle_hash"), "key", "left").select(
        "key.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(F.col("bytes"), F.col("spans")).alias("kept"),
    )


def doubling_offsets(min_length: int) -> list[int]:
    """Return the lookahead offset of each pass, capping the last so the final prefix length is ``min_length``."""
    offsets, prefix_length = [], INITIAL_PREFIX_LENGTH
    while prefix_length < min_length:
        offsets.append(min(prefix_length, min_length - prefix_length))
        prefix_length += offsets[-1]
    return offsets


def _find_spans_to_remove(
    texts: DataFrame, min_length: int, block_bytes: int
) -> DataFrame:
    offsets = doubling_offsets(min_length)
    with ScratchDirectory(texts.sparkSession) as scratch:
        blocks = _build_candidate_blocks(texts, min_length, block_bytes, scratch)
        for _ in offsets[:-1]:
            blocks = blocks.sort(partial(_pairs_with_ties, offsets), _assign_ranks)
            if blocks.all_answers_zero():
                break
        else:
            blocks = blocks.sort(partial(_pairs_with_owners, offsets), _earliest_owners)
        return materialize(
            _merge_spans(
                blocks.apply(
                    partial(_find_duplicate_spans, offsets), DUPLICATE_SPANS_SCHEMA
                )
            )
        )


def _build_candidate_blocks(
    texts: DataFrame, min_length: int, block_bytes: int, scratch: ScratchDirectory
) -> TextBlocks:
    """Pack candidate duplicate passages into blocks, co-locating similar ones so each block emits fewer pairs."""
    step = max(block_bytes // 8, min_length)
    chunks_expr = f"""transform(sequence(0L, length(bytes) - {min_length}, {step}),
                                start -> struct(start, substring(bytes, start + 1, {step + min_length - 1})))"""
    eligible_texts = texts.filter(F.length("bytes") >= min_length)
    chunks = eligible_texts.select(
        "key.*", F.inline(F.expr(chunks_expr)).alias("start", "bytes")
    )
    with ScratchDirectory(texts.sparkSession) as prefilter_dir:
        passages = prefilter_dir.store(
            find_shared_passages(
                TextBlocks.pack(chunks, prefilter_dir, block_bytes), min_length
            )
        )
        sort_keys = ["family", F.xxhash64("bytes"), "doc_id", "start"]
        return TextBlocks.pack(
            passages.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            scratch,
            block_bytes,
        )


class _SuffixRankPairs:
    """Rank pairs for a block's tied suffixes, recomputed from its bytes and the ranks from previous passes.

    Only the ranks of distinct pairs are persisted between passes, which takes far less space than one rank
    per position. ``positions`` lists the suffixes sorted by rank pair, and ``groups`` holds the offsets
    of each group of equal pairs in that list.
    """

    def __init__(
        self, block: Block, offsets: list[int], previous_ranks: list[np.ndarray]
    ):
        self._block = block
        self._prefix = INITIAL_PREFIX_LENGTH
        self._pair_up(*dense_ranks(block.words()), offsets[0])
        for ranks, offset in zip(previous_ranks, offsets[1:]):
            rank_indices = np.full(len(block.data), -1, np.int32)
            tied_indices = np.where(
                ranks > 0, np.arange(len(ranks), dtype=np.int32), -1
            )
            rank_indices[self.positions] = np.repeat(tied_indices, np.diff(self.groups))
            self._pair_up(ranks, rank_indices, offset)

    def entries(self, values: np.ndarray) -> np.ndarray:
        """Return the distinct rank pairs in ascending order, each with its value."""
        first_positions = self.positions[self.groups[:-1]]
        return entries(
            self._ranks[self._places[first_positions]],
            self._ranks[self._places[first_positions + self._offset]],
            values,
        )

    def _pair_up(
        self, ranks: np.ndarray, rank_indices: np.ndarray, offset: int
    ) -> None:
        """Group tied suffixes by rank pair.

        ``rank_indices`` maps each position to its index in the sorted ``ranks``, or -1 if its suffix is unique.
        """
        self._ranks, self._places, self._offset = ranks, rank_indices, offset
        self._prefix += offset
        current = rank_indices[:-offset]
        lookahead = rank_indices[offset:]
        tied_positions = np.flatnonzero(
            (current >= 0)
            & (lookahead >= 0)
            & self._block.has_room(self._prefix)[:-offset]
        )
        order, self.groups = sort_and_group(
            current[tied_positions].astype(np.int64) * len(ranks)
            + lookahead[tied_positions]
        )
        self.positions = tied_positions[order]


def _pairs_with_ties(
    offsets: list[int], block: Block, previous_ranks: list[np.ndarray]
) -> np.ndarray:
    suffixes = _SuffixRankPairs(block, offsets, previous_ranks)
    return suffixes.entries(np.diff(suffixes.groups) > 1)


def _assign_ranks(
    key_range: int, tied_within_block: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Assign ranks in pair order across all key ranges. A pair that occurs only once gets rank zero."""
    is_tied = (np.diff(group_offsets) > 1) | (tied_within_block[group_offsets[:-1]] > 0)
    return np.where(is_tied, (key_range << 32) + np.cumsum(is_tied), 0)


def _pairs_with_owners(
    offsets: list[int], block: Block, previous_ranks: list[np.ndarray]
) -> np.ndarray:
    suffixes = _SuffixRankPairs(block, offsets, previous_ranks)
    return suffixes.entries(
        np.minimum.reduceat(
            block.owners(np.minimum)[suffixes.positions], suffixes.groups[:-1]
        )
    )


def _earliest_owners(
    _: int, doc_ids: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    return np.minimum.reduceat(doc_ids, group_offsets[:-1])


def _find_duplicate_spans(
    offsets: list[int], block: Block, answers: list[np.ndarray]
) -> pa.Table:
    """Return each row's spans covered by suffixes that tie with a suffix from an earlier document."""
    prefix_length = INITIAL_PREFIX_LENGTH + sum(offsets)
    min_doc_ids = np.where(
        block.has_room(prefix_length), block.owners(np.minimum), MAX_DOC_ID
    )
    if len(answers) == len(offsets):
        suffixes = _SuffixRankPairs(block, offsets, answers[:-1])
        min_doc_ids[suffixes.positions] = np.repeat(
            answers[-1], np.diff(suffixes.groups)
        )
    sizes = block.sizes[block.string_of_row]
    positions = ranges(block.offsets[block.string_of_row], sizes)
    row_offsets = sizes_to_offsets(sizes)
    starts, ends = find_true_runs(
        min_doc_ids[positions] < np.repeat(block.doc_of_row, sizes)
    )
    row_indices = np.searchsorted(row_offsets, starts, "right") - 1
    shift = block.rows["start"].to_numpy()[row_indices] - row_offsets[row_indices]
    keys = {
        name: block.rows[name].take(row_indices) for name in ("doc_id", "text_hash")
    }
    return pa.table(
        keys | {"start": starts + shift, "end": ends + shift + prefix_length - 1}
    )


def _merge_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. A document always has fewer spans than bytes."""

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def merge_intervals(spans: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        # Offset each document past the previous ones so a single running maximum covers the whole batch.
        row_indices = np.repeat(np.arange(len(spans)), spans.value_lengths())
        running_max_end = np.maximum.accumulate(ends + (row_indices << 32))
        group_starts = np.flatnonzero(
            starts + (row_indices << 32) > np.append(-1, running_max_end[:-1])
        )
        merged = pa.StructArray.from_arrays(
            [starts[group_starts], np.maximum.reduceat(ends, group_starts)],
            ["start", "end"],
        )
        return list_column(
            merged,
            np.searchsorted(row_indices[group_starts], np.arange(len(spans) + 1)),
        )

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return duplicate_spans.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        merge_intervals(sorted_spans).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Uses a UDF, as Spark's ``substring`` would copy the full text per span."""

    def remove_from_text(text: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    @F.arrow_udf("binary")
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        remaining = (
            row_spans and remove_from_text(text.as_py(), row_spans)
            for text, row_spans in zip(texts, span_lists.to_pylist())
        )
        return pa.array(remaining, pa.binary())

    return F.coalesce(remove_from_batch(F.when(spans.isNotNull(), data), spans), data)
