"""Tests for exact substring deduplication against a naive reference implementation."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from plumbline.llm import suffix_dedup
from plumbline.llm.suffix_dedup import doubling_offsets, remove_repeats
from plumbline.llm.text_blocks import TextBlocks
from plumbline.runtime import get_shared_dir
from plumbline.sources.files import glob_paths
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def naive_substring_dedup(rows, min_length):
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_substring = {}
    for sort_key, data in sorted(encoded_docs, reverse=True):
        first_doc_by_substring.update(
            {
                data[start : start + min_length]: sort_key
                for start in range(len(data) - min_length + 1)
            }
        )
    for (doc_id, _), (sort_key, data) in zip(rows, encoded_docs):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            duplicate_mask[start : start + min_length] |= (
                first_doc_by_substring[data[start : start + min_length]] < sort_key
            )
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_naive_dedup(spark, rows, min_length=50, **kwargs):
    result = remove_repeats(
        create_documents_df(spark, rows), min_length=min_length, **kwargs
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [list(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        naive_substring_dedup(rows, min_length), key=repr
    )
    return actual


def generate_overlapping_documents(seed, num_docs):
    """Yield documents that mix random text with shared substrings of lengths around the dedup threshold."""
    rng = Random(seed)
    sources = [generate_text(rng, 80, language) for language in ("xa", "xb", "xc")] + [
        "a" * 300,
        "ab" * 200,
    ]
    for doc_id in rng.sample(range(-num_docs, num_docs), num_docs):
        parts = []
        for source in rng.choices(sources, k=rng.randint(0, 5)):
            start = rng.randrange(len(source))
            parts.append(
                source[start : start + rng.choice([15, 16, 48, 49, 50, 51, 200])]
            )
            parts.append(generate_text(rng, rng.randint(0, 9)))
        yield doc_id, "".join(parts)


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(50, 1 << 21), (50, 1500), (16, 4000), (77, 2000)]
)
def test_matches_naive_dedup_across_min_lengths_and_block_sizes(
    spark, length, block_bytes
):
    rows = list(generate_overlapping_documents(length, 80))
    duplicate_rows = [(None, rows[0][1]), (rows[1][0], rows[2][1]), rows[3]]
    actual = assert_matches_naive_dedup(
        spark,
        [*rows, *duplicate_rows, *EDGE_CASE_ROWS],
        length,
        block_bytes=block_bytes,
    )
    assert any(spans for _, _, spans, _ in actual)


def test_removes_only_cross_document_repeats_that_reach_min_length(spark):
    passage = "The quick brown fox jumps over the lazy dog again."
    rows = [
        (1, f"{passage}|{passage}"),
        (2, f"<{passage}>"),
        (3, f"({passage[:49]})"),
        (4, passage[:30]),
        (5, passage[30:]),
    ]
    deduped_texts = {
        doc_id: data.decode()
        for doc_id, _, _, data in assert_matches_naive_dedup(spark, rows)
    }
    assert len(passage) == 50 and deduped_texts == dict(rows) | {2: "<>"}


def test_removed_span_can_split_multibyte_character(spark):
    actual = assert_matches_naive_dedup(
        spark, [(1, "x" * 49 + "é"), (2, "x" * 49 + "è")]
    )
    assert max(actual) == (2, 51, [[0, 50]], "è".encode()[1:])


def test_handles_high_frequency_passage_and_long_documents(spark, many_slices):
    rng = Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    rows = [
        (doc_id, f"{generate_text(rng, 5)} {passage}" if doc_id % 3 else passage)
        for doc_id in range(300)
    ]
    edited_text = long_text[:100_000] + "?" + long_text[100_001:]
    assert_matches_naive_dedup(
        spark, [*rows, (400, long_text), (401, edited_text)], block_bytes=40_000
    )


def test_sorting_stops_once_all_ranks_are_unique(spark, monkeypatch):
    sort_callbacks = []
    original_sort = TextBlocks.sort
    monkeypatch.setattr(
        TextBlocks,
        "sort",
        lambda *args: sort_callbacks.append(args[2]) or original_sort(*args),
    )
    assert_matches_naive_dedup(
        spark,
        [
            (doc_id, generate_text(Random(doc_id), 30, language))
            for doc_id, language in enumerate(["xa", "xb", "xc"])
        ],
    )
    assert sort_callbacks[1:] == [suffix_dedup._assign_ranks]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS], ids=["no rows", "only short texts"]
)
def test_empty_or_short_input_leaves_no_scratch_files(spark, rows):
    paths_before = glob_paths(spark, f"{get_shared_dir(spark)}/scratch-*")
    assert_matches_naive_dedup(spark, rows)
    assert glob_paths(spark, f"{get_shared_dir(spark)}/scratch-*") == paths_before


def test_prefix_doubling_offsets_and_min_length_validation(spark):
    assert (doubling_offsets(50), doubling_offsets(16), doubling_offsets(64)) == (
        [8, 16, 18],
        [8],
        [8, 16, 32],
    )
    with pytest.raises(ValueError, match="at least 16"):
        remove_repeats(create_documents_df(spark, []), min_length=15)
