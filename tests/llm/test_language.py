"""Test language identification on held-out data, and its components against reference computations."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plumbline.llm import language
from plumbline.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from plumbline.llm.language import LanguageModel, identify_languages, filter_by_language
from plumbline.llm.sampling import balanced_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows


def generate_labelled_documents(seed, counts):
    rng = Random(seed)
    languages = [lang for lang, count in zip(SYLLABLES, counts) for _ in range(count)]
    return [
        (doc_id, generate_text(rng, rng.randint(5, 60), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


TRAINING_ROWS = [
    *generate_labelled_documents(0, (200, 30, 8)),
    (None, None, "xz"),
    (1, "123", "xz"),
    (2, "unlabelled", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        create_documents_df(spark, TRAINING_ROWS, "lang string"), max_examples=100
    )


def test_identifies_held_out_documents_from_full_text_ignoring_labels(spark, model):
    rows = [
        *generate_labelled_documents(1, (30, 30, 30)),
        (
            99,
            generate_text(Random(1), 3_000) + generate_text(Random(1), 200_000, "xb"),
            "xb",
        ),
    ]
    predictions = collect_sorted_rows(
        identify_languages(
            create_documents_df(
                spark, [(*row[:2], "xa") for row in rows], "lang string"
            ),
            model,
        )
    )
    assert [row[1] for row in predictions] == [row[2] for row in rows]
    assert (
        model.languages == list(SYLLABLES)
        and 0.8 < np.mean([row[2] for row in predictions]) < 1
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    )
    assert collect_sorted_rows(predictions_df.filter("lang_pred = 'und'")) == [
        (doc_id, "und", 0.0) for doc_id in (9001, 9002, 9003, 9004, None)
    ]
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert get_physical_plan(predictions_df).count("predict(") == 1


def test_filter_keeps_high_confidence_rows_and_all_columns(spark, model):
    rows = [
        *generate_labelled_documents(2, (2, 2, 2)),
        (7, None, "xa"),
        (8, "文字", "xa"),
    ]
    docs_df = create_documents_df(spark, rows, "lang string")
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, min_confidence=0.6)
    ) == collect_sorted_rows(docs_df.filter("doc_id < 7"))
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, languages=["xc"], min_confidence=0.6),
        "doc_id",
    ) == [(4,), (5,)]


@pytest.mark.parametrize("counts", [(200, 0, 0), (200, 40, 0)])
def test_filter_rejects_script_only_quoted_in_training_data(spark, counts):
    rng = Random(3)
    mixed_script_row = (
        999,
        f"{generate_text(rng, 40)} {generate_text(rng, 8, 'xc')}",
        "xa",
    )
    model = LanguageModel.fit(
        create_documents_df(
            spark,
            [*generate_labelled_documents(0, counts), mixed_script_row],
            "lang string",
        )
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_text(rng, 40)),
            (2, generate_text(rng, 40, "xc")),
            mixed_script_row[:2],
        ],
    )
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [
        (1,),
        (999,),
    ]
    assert get_physical_plan(filter_by_language(docs_df, model)).count("predict(") == 1


def test_filter_keeps_all_texts_with_letters_when_trained_without_labels(spark):
    docs_df = create_documents_df(
        spark, [(*row, None) for row in EDGE_CASE_ROWS], "lang string"
    )
    model = LanguageModel.fit(docs_df)
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [
        (9005,),
        (9005,),
        (9006,),
        (9006,),
        (None,),
    ]
    assert filter_by_language(docs_df, model, languages=["xa"]).isEmpty()


def test_fit_is_independent_of_partitioning(spark, model):
    refitted = LanguageModel.fit(
        create_documents_df(spark, TRAINING_ROWS[::-1], "lang string").repartition(5),
        max_examples=100,
    )
    assert np.allclose(
        refitted.weights, model.weights
    ) and refitted.temperature == pytest.approx(model.temperature)


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0.0)), ([(1, "kalo", "xa")], ("xa", 1.0))]
)
def test_handles_empty_or_single_row_training_set(spark, rows, verdict):
    model = LanguageModel.fit(create_documents_df(spark, rows, "lang string"))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), model)
    ) == [(1, *verdict)]
    assert filter_by_language(create_documents_df(spark, []), model).isEmpty()


def test_ngram_counts_match_python_reference():
    texts = ["Kalo kalo, ÜNGE 12 да!", "", None, "a"]
    row_indices, _, counts = language._count_ngrams(pa.array(texts))
    for row_index, text in enumerate(texts):
        padded = re.sub(r"[\W\d]+", " ", f" {text or ''} ".lower())
        ngram_counts = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts[row_indices == row_index]) == sorted(ngram_counts.values())


def test_l1_penalty_zeroes_noise_weights_and_keeps_signal():
    rng = np.random.default_rng(0)
    examples = [
        Example(
            np.array([label, *rng.choice(range(3, 500), 4, replace=False)]),
            np.ones(5),
            label,
        )
        for label in rng.integers(0, 3, 300)
    ]
    sparse_weights, dense_weights = (
        Ftrl(l1=l1).fit(examples, 500, 3) for l1 in (1.0, 0.0)
    )
    assert sparse_weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert np.count_nonzero(sparse_weights[3:]) < 0.02 * np.count_nonzero(
        dense_weights[3:]
    )


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 4))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_balanced_sample_respects_size_limit_and_retains_rare_labels(spark):
    df = spark.range(10_000).withColumn(
        "label", F.expr("CASE WHEN id < 20 THEN 0 WHEN id < 1000 THEN 1 ELSE 2 END")
    )
    counts = dict(
        balanced_sample(df, "label", F.col("id"), 420)
        .groupBy("label")
        .count()
        .collect()
    )
    assert (
        sum(counts.values()) <= 420
        and counts[0] >= 17
        and 160 < counts[1] < 240
        and 160 < counts[2] < 240
    )


def test_balanced_sample_is_not_dominated_by_duplicates(spark):
    df = spark.range(2_000).withColumn("label", F.lit(0))
    sampled_row = balanced_sample(df, "label", F.col("id"), 100).first()
    duplicates_df = spark.range(1_000).select(
        F.lit(sampled_row.id).cast("long"), F.lit(0)
    )
    sample = collect_sorted_rows(
        balanced_sample(df.union(duplicates_df), "label", F.col("id"), 150)
    )
    assert len(set(sample)) == len(sample) > 75
