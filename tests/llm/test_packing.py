"""Tests that sequence packing matches naive best-fit decreasing and round-trips tokens exactly."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumbline.llm import tokens
from plumbline.llm.best_fit import plan_best_fit
from plumbline.llm.packing import assemble_sequences, pack_chunks
from plumbline.llm.tokens import default_tokenizer_path, tokenize_and_chunk
from plumbline.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def naive_bin_packing(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def validate_and_get_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert loads[sequence_id] == offset
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=120)
        )
    )
)
def test_best_fit_plan_matches_naive_bin_packing(case):
    capacity, lengths = case
    placements = [
        (
            run.first_bin + slot // run.per_bin,
            run.first_offset + slot % run.per_bin * run.length,
            run.length,
        )
        for run in plan_best_fit(Counter(lengths), capacity)
        for slot in range(run.per_bin * run.n_bins)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert validate_and_get_bin_loads(placements) == naive_bin_packing(
        lengths, capacity
    )


def test_best_fit_plan_stays_small_for_a_trillion_chunks():
    length_counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), 1)
    )
    assert len(plan_best_fit(length_counts, 2048)) < 20_000


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(default_tokenizer_path()).read_text(encoding="utf-8")
    return tokens._Encoder(tokenizer_json), tokens._CachedWordEncoder(tokenizer_json)


# Whitespace, combining marks, and characters that normalisation or lowercasing splits, joins or reorders.
EDGE_CASE_CHARS = " \t\n\x1c\x85\xa0\u2000'sa1.İΣ\u0301\u0323\u0344\u0958\u0f73\u1100\u1161\u11a8\u212b\ufb2c\U0001d160"


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS) | st.text(), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    full_text_ids, per_word_ids = (
        [list(part) for encoded in encoder.encode(pa.array(texts)) for part in encoded]
        for encoder in encoders
    )
    assert per_word_ids == full_text_ids


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_round_trip_all_documents(spark, file, by_word):
    rng = Random(0)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60), rng.choice(list(SYLLABLES))))
        for doc_id in range(60)
    ]
    rows += [
        (100, generate_text(rng, 20_000)),
        (101, "It's <|endoftext|>ΟΔΟΣ ́x\x85y 'll"),
        (102, "a " * 63),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            create_documents_df(spark, rows), tokenizer_path, 64, by_word=by_word
        ),
        64,
    )
    actual = [
        (
            segment.doc_id,
            segment.piece,
            np.frombuffer(sequence.ids, "<u4")[segment.offset :][
                : segment.length
            ].tolist(),
        )
        for sequence in assemble_sequences(packed_df).collect()
        for segment in sequence.segments
    ]
    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    loads = validate_and_get_bin_loads(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert loads == naive_bin_packing([len(ids) for *_, ids in expected], 64)
    assert packed_df.filter("start != 64 * piece").isEmpty()


def test_packing_is_independent_of_partitioning_with_skew_and_duplicates(
    spark, many_slices
):
    rows = [(i // 2, 7 if i % 3 else 1 + i % 20) for i in range(600)]
    chunks_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, length int")
    )
    first_df, second_df = (
        pack_chunks(chunks_df.repartition(num_partitions), 20)
        for num_partitions in (2, 5)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df) and sorted(
        first_df.columns
    ) == sorted(chunks_df.columns)
    assert validate_and_get_bin_loads(
        collect_sorted_rows(first_df, "sequence_id", "offset", "length")
    ) == naive_bin_packing([n for _, n in rows], 20)


@pytest.mark.parametrize("length", [None, 0, 21])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 20"):
        pack_chunks(create_local_df(spark, [(length,)], "length int"), 20)


def test_empty_input_returns_no_sequences(spark):
    assert pack_chunks(
        tokenize_and_chunk(
            create_documents_df(spark, []), default_tokenizer_path(), 8, by_word=True
        ),
        8,
    ).isEmpty()
