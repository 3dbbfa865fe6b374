"""A lossless prefilter for suffix sorting that selects passages which may contain a duplicate substring.

An *anchor* is a substring about two thirds of the minimum match length, selected by its content alone
(a closed syncmer; Edgar, 2021). Every anchor inside a duplicated string is also duplicated, so a string
containing an anchor unique to one document cannot be a duplicate. Anchors are compared by hash:
collisions can cause false positives, but never false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    ranges,
    sliding_reduce,
    sort_and_group,
)
from plumbline.llm.text_blocks import Block, TextBlocks, entries

PASSAGES_SCHEMA = "doc_id long, text_hash long, start long, bytes binary, family long"
ANCHOR_BITS = 48
# Also split at about one in ANCHORS_PER_CUT anchors, so that near duplicates yield mostly identical passages.
ANCHORS_PER_CUT, MIN_CUT_DISTANCE = 12, 32


def find_shared_passages(texts: TextBlocks, length: int) -> DataFrame:
    """Return passages covering every occurrence of every ``length``-byte substring found in multiple documents.

    Each row holds a passage's document, ``start`` and ``bytes``. Similar passages tend to share a ``family``.
    """
    flagged = texts.sort(
        lambda block, _: _Anchors(block, length).entries(), _is_in_multiple_documents
    )
    return flagged.apply(
        lambda block, results: _Anchors(block, length).passages(results[0] > 0),
        PASSAGES_SCHEMA,
    )


def _is_in_multiple_documents(
    _: int, shared_within_block: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    return (np.diff(group_offsets) > 1) | (shared_within_block[group_offsets[:-1]] > 0)


class _Anchors:
    """The anchors of one block, in text order."""

    def __init__(self, block: Block, length: int):
        self.block = block
        self.length = length
        self.width = length * 16 // 25
        words = block.words()
        max_offset = min(length - self.width + 1, self.width - 8)
        word_hashes = (words * GOLDEN_RATIO_64 >> 32).astype(np.uint32)
        window_min = sliding_reduce(np.minimum, word_hashes, max_offset + 1)
        is_syncmer = (window_min == word_hashes[:-max_offset]) | (
            window_min == word_hashes[max_offset:]
        )
        self.positions = np.flatnonzero(
            is_syncmer & block.has_room(self.width)[:-max_offset]
        )
        hashes = np.zeros(len(self.positions), np.uint64)
        for offset in (*range(0, self.width - 8, 8), self.width - 8):
            hashes = mix64(hashes ^ words[self.positions + offset])
        self.hashes = mix64(hashes) >> 64 - ANCHOR_BITS
        self.order, self.groups = sort_and_group(self.hashes)

    def entries(self) -> np.ndarray:
        """Return one entry per distinct anchor, flagged if it occurs in multiple documents within this block."""
        positions = self.positions[self.order]
        starts = self.groups[:-1]
        min_doc, max_doc = (
            op.reduceat(self.block.owners(op)[positions], starts)
            for op in (np.minimum, np.maximum)
        )
        return entries(self.hashes[self.order[starts]], 0, min_doc != max_doc)

    def passages(self, is_shared: np.ndarray) -> pa.Table:
        """Return the candidate passages of every row, given which of the distinct anchors are shared."""
        block = self.block
        starts, ends = self._stretches(is_shared)
        anchor_bounds = np.searchsorted(
            self.positions, np.column_stack([starts, ends - self.width + 1]).ravel()
        )
        min_hashes = np.minimum.reduceat(
            np.append(self.hashes.view(np.int64), 0), anchor_bounds
        )[::2]
        passage_bounds = np.searchsorted(starts, block.offsets)
        counts = np.diff(passage_bounds)[block.string_of_row]
        row_idx = np.repeat(np.arange(len(counts)), counts)
        passage_idx = ranges(passage_bounds[block.string_of_row], counts)
        data = block.data.tobytes()
        passage_bytes = pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        shift = block.rows["start"].to_numpy() - block.offsets[block.string_of_row]
        return pa.table(
            {
                "doc_id": block.rows["doc_id"].take(row_idx),
                "text_hash": block.rows["text_hash"].take(row_idx),
                "start": starts[passage_idx] + shift[row_idx],
                "bytes": passage_bytes.take(passage_idx),
                "family": min_hashes[passage_idx],
            }
        )

    def _stretches(self, is_shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.block.data)
        window_size = self.length - self.width + 1
        is_unshared = np.zeros(size + window_size - 1, bool)
        is_unshared[
            self.positions[self.order[np.repeat(~is_shared, np.diff(self.groups))]]
        ] = True
        is_candidate = np.append(
            self.block.has_room(self.length)
            & ~sliding_reduce(np.logical_or, is_unshared, window_size),
            False,
        )
        cut_points = self.positions[self.hashes % ANCHORS_PER_CUT == 0]
        is_boundary = np.diff(is_candidate, prepend=False)
        is_boundary[cut_points[np.diff(cut_points, prepend=0) >= MIN_CUT_DISTANCE]] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        start_idx = np.flatnonzero(is_candidate[boundaries])
        return boundaries[start_idx], boundaries[start_idx + 1] + self.length - 1
