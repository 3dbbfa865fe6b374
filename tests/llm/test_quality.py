"""Tests for text statistics against a naive reference, and for the label model against known accuracies."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.llm.label_model import LabelModel
from plumbline.llm.quality import assess_quality, compute_text_statistics
from plumbline.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def naive_quality_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_naive_counts(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "É\t", "#<", "\n", "\n", "\r\n", " ", "😀\x0b", " "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(150)
    ] + EDGE_CASE_ROWS
    rows += [
        (200, generate_text(rng, 150_000).replace(". ", ".\n")),
        (201, "la " * 100_000),
    ]
    stats_df = compute_text_statistics(create_documents_df(spark, rows))
    assert_same_rows(
        collect_sorted_rows(stats_df, "doc_id", *COUNT_COLUMNS),
        [(doc_id, *naive_quality_counts(text or "")) for doc_id, text in rows],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(stats_df))


def test_expectation_maximisation_recovers_known_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.7)
    votes_df = create_local_df(spark, zip(votes.tolist()), "votes array<int>")
    model = LabelModel.fit(votes_df, F.col("votes"), 5)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert (
        model.chance_good((1, 0, 0, -1, -1)) > 0.5 > model.chance_good((-1, 0, 0, 1, 1))
    )
    for pattern, posterior in (
        votes_df.distinct().select("votes", model.posterior(F.col("votes"))).collect()
    ):
        assert posterior == pytest.approx(model.chance_good(pattern))


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    rng = Random(1)
    # Corrupt synthetic text to produce low-quality documents.
    corruptions = [
        lambda t: t.replace(" ", " | "),
        lambda t: t.replace(" ", "### "),
        lambda t: t.upper().replace(" ", "!! "),
    ]
    clean_rows = [(doc_id, generate_text(rng, 150)) for doc_id in range(200)]
    duplicate_line_rows = [
        (200 + i, generate_text(rng, 150) + "\nMenu.\nMenu.") for i in range(10)
    ]
    corrupted_rows = [
        (1000 + i, corruptions[i % 3](generate_text(rng, 150))) for i in range(45)
    ]
    base_failure_rows = [
        (2000, generate_text(rng, 49)),
        (2001, "So it goes. " * 30),
        *EDGE_CASE_ROWS,
    ]
    assessed_df, _ = assess_quality(
        create_documents_df(
            spark, clean_rows + duplicate_line_rows + corrupted_rows + base_failure_rows
        )
    )
    assert collect_sorted_rows(assessed_df.where("kept"), "doc_id") == [
        (doc_id,) for doc_id in range(210)
    ]
    assert assessed_df.where("kept AND array_contains(votes, -1)").count() >= len(
        duplicate_line_rows
    )
    counts = [
        (doc_id, naive_quality_counts(text or ""))
        for doc_id, text in corrupted_rows + base_failure_rows
    ]
    expected_failures = [
        (doc_id,)
        for doc_id, (n_words, *_, n_repeat_words) in counts
        if n_words < 50 or 2 * n_repeat_words > n_words
    ]
    assert_same_rows(
        collect_sorted_rows(assessed_df.where("base_failed"), "doc_id"),
        expected_failures,
    )


def test_handles_empty_input_and_single_document(spark):
    assert assess_quality(create_documents_df(spark, []))[0].isEmpty()
    assert (
        assess_quality(create_documents_df(spark, [(1, generate_text(Random(0), 50))]))[
            0
        ]
        .first()
        .kept
    )
