"""Test greedy string tiling against a brute-force reference, and the detection of injected benchmark items."""

from __future__ import annotations

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import decontamination
from plumbline.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from plumbline.llm.tiling import greedy_tiles
from plumbline.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def naive_greedy_string_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(p, t):
        pairs = [*zip(pattern[p:], text[t:]), (None, None)]
        return next(
            n for n, (left, right) in enumerate(pairs) if left is None or left != right
        )

    while True:
        matches = [
            (p, t, get_match_length(p, t))
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        p, t, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length] = text[t : t + length] = [None] * length


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


@settings(max_examples=400, deadline=None)
@given(
    pattern=st.lists(st.integers(-1, 1), max_size=25),
    text=st.lists(st.sampled_from([-1, 0, 1, 0, 1, None]), max_size=30),
    min_match=st.integers(1, 4),
)
def test_karp_rabin_tiling_matches_naive_tiling(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == naive_greedy_string_tiling(
        pattern, text, min_match
    )


@pytest.mark.parametrize(("min_match", "min_coverage"), [(3, 0.5), (4, 0.3), (2, 1.0)])
def test_ngram_join_finds_all_overlapping_pairs(spark, min_match, min_coverage):
    rng = Random(min_match)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=6 + item_id))) for item_id in range(10)
    ]
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 40))))
        for doc_id in range(40)
    ] + EDGE_CASE_ROWS
    expected = []
    for doc_id, text in rows:
        for item_id, question in items:
            tiles = sorted(
                naive_greedy_string_tiling(
                    question.split(), re.findall(r"\w+", text or ""), min_match
                )
            )
            if (
                coverage := sum(tile[2] for tile in tiles) / len(question.split())
            ) >= min_coverage:
                expected.append((doc_id, item_id, coverage, tiles))
    docs_df = create_documents_df(spark, rows)
    overlaps_df = find_overlaps(
        docs_df,
        create_benchmark_df(spark, items),
        min_match=min_match,
        min_coverage=min_coverage,
    )
    assert expected
    assert_same_rows(
        collect_sorted_rows(overlaps_df, "key.doc_id", "item_id", "coverage", "tiles"),
        expected,
    )


def test_detects_reordered_reformatted_and_embedded_items(spark):
    rng = Random(0)
    first, second, third, fourth = (
        generate_text(rng, 6, "xb").replace("ß", "s") for _ in range(4)
    )
    item = " ".join([first, second, third, fourth])
    rows = [
        (
            1,
            f"{fourth} {generate_text(rng, 30)} {second} {first} {generate_text(rng, 9)} {third}",
        ),
        (2, item.upper().replace(" ", " | ")),
        (3, f"{generate_text(rng, 200_000)} {item}"),
        (4, f"{first} {generate_text(rng, 30)}"),
        (5, f"{first} " * 4),
        (None, f"{third} {first}"),
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    benchmark_df = create_benchmark_df(
        spark, [(8, item), (7, item.lower()), (None, None), (9, ""), (10, "one")]
    )
    flags_df = flag_contaminated(docs_df, benchmark_df)
    full_matches = [(doc_id, True, 1, 7, 1.0) for doc_id in (1, 2, 3)]
    assert collect_sorted_rows(flags_df.filter("contaminated")) == [
        *full_matches,
        (None, True, 1, 7, 0.5),
    ]
    assert set(
        collect_sorted_rows(
            flags_df.filter("NOT contaminated"), "n_items", "item_id", "coverage"
        )
    ) == {(0, None, 0.0)}
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(clean_df, "doc_id", "text"), rows[3:5] + EDGE_CASE_ROWS
    )


def test_prefix_shared_by_all_items_generates_no_candidates(spark):
    prefix = "which one of the following statements is true about"
    items_df = decontamination._hash_benchmark_items(
        create_benchmark_df(
            spark, [(n, f"{prefix} {generate_text(Random(n), 20)}") for n in range(30)]
        ),
        5,
    )
    probes_df = decontamination._index_item_ngrams(items_df, 5, 0.5).filter("is_probe")
    assert set(collect_sorted_rows(probes_df.groupBy("seed").count(), "count")) == {
        (1,)
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b c d e f")])
    ).isEmpty()
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
