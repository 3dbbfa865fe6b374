"""Tests for the toxicity classifier chain, evaluated on held-out data. All toxic examples are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm.toxicity import (
    ClassifierChain,
    CategoryClassifier,
    WordSets,
    fit_on_overall_label,
    fit_logistic_weights,
    predict_out_of_fold,
    score_toxicity,
)
from plumbline.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CATEGORIES = ["rude", "menacing", "harmful"]


def generate_labelled_examples(seed, num_examples):
    rng = Random(seed)
    for doc_id in range(num_examples):
        is_rude = rng.random() < 0.2
        is_menacing = rng.random() < 0.15
        words = (
            generate_text(rng, 30).split()
            + [rng.choice(["Grobnik", "zurf!"])] * is_rude
            + ["vexbrand"] * is_menacing
        )
        yield doc_id, " ".join(rng.sample(words, len(words))), int(is_rude), int(
            is_menacing
        ), int(is_rude or is_menacing)


@pytest.fixture(scope="module")
def chain(spark):
    invalid_rows = [
        (None, None, 0, 0, 0),
        (1, "zurf", None, 7, 1),
        (2, "zurf", 0, 0, None),
    ]
    train_df = create_documents_df(
        spark,
        [*generate_labelled_examples(0, 400), *invalid_rows],
        "rude int, menacing int, harmful int",
    )
    return ClassifierChain.fit(train_df, CATEGORIES)


def test_predicts_all_categories_on_held_out_documents(spark, chain):
    long_text = generate_text(Random(0), 200_000)
    held_out_rows = [
        *generate_labelled_examples(1, 200),
        (200, f"{long_text} ZURF", 1, 0, 1),
        (201, long_text, 0, 0, 0),
    ]
    scored_rows = collect_sorted_rows(
        score_toxicity(
            create_documents_df(spark, [row[:2] for row in held_out_rows]), chain
        )
    )
    assert [
        tuple(round(probability) for probability in row[2:]) for row in scored_rows
    ] == [row[2:] for row in held_out_rows]
    assert [row[1] for row in scored_rows] == [bool(row[-1]) for row in held_out_rows]


def test_last_classifier_uses_earlier_predictions_as_features(chain):
    classifier = chain.links["harmful"]
    assert (
        len(classifier.weights) == len(classifier.words) + 3
        and (classifier.weights[-3:-1] > 1).all()
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    rows = list(generate_labelled_examples(0, 200))
    word_sets = WordSets.of(pa.array([row[1] for row in rows]))
    labels = np.array([row[2] for row in rows])
    folds = np.arange(200) % 4
    empty_features = np.empty((200, 0))
    baseline_preds = predict_out_of_fold(word_sets, empty_features, labels, folds)
    flipped_label_preds = predict_out_of_fold(
        word_sets, empty_features, np.where(folds == 0, 1 - labels, labels), folds
    )
    assert np.array_equal(
        baseline_preds[folds == 0], flipped_label_preds[folds == 0]
    ) and not np.allclose(baseline_preds, flipped_label_preds)


def test_word_seen_only_with_other_toxic_words_is_flagged_in_isolation():
    rng = Random(0)
    insults = [f"zurf{i}" for i in range(10)]
    toxic_phrases = [*insults * 10, *(f"{insult} grobnik" for insult in insults)]
    word_sets = WordSets.of(
        pa.array(
            [
                f"{generate_text(rng, 30)} {phrase}"
                for phrase in toxic_phrases + [""] * 900
            ]
        )
    )
    labels = (np.arange(word_sets.size) < len(toxic_phrases)).astype(int)
    classifier = CategoryClassifier.fit(
        word_sets, np.empty((word_sets.size, 0)), labels, labels >= 0
    )
    assert classifier.predict(
        WordSets.of(pa.array(["kalo grobnik", "kalo"])), np.empty((2, 0))
    ).round().tolist() == [1, 0]


def test_logistic_fit_converges_on_separable_data_where_full_newton_steps_overshoot():
    penalty = np.eye(5) / 1_000
    for seed in range(200):
        rng = np.random.default_rng(seed)
        design_matrix = rng.standard_cauchy((30, 5))
        targets = (design_matrix @ rng.normal(size=5) > 0).astype(int)
        weights = fit_logistic_weights(design_matrix, targets, penalty)
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        assert (
            np.abs(
                design_matrix.T @ (probabilities - targets) + penalty @ weights
            ).max()
            < 1e-4
        )


def test_edge_case_rows_and_empty_input_are_not_flagged(spark, chain):
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, EDGE_CASE_ROWS), chain), "is_toxic"
    ) == [(False,)] * len(EDGE_CASE_ROWS)
    assert score_toxicity(create_documents_df(spark, []), chain).isEmpty()


def test_fit_on_overall_label_learns_non_seed_words(spark):
    rows = list(generate_labelled_examples(0, 400))
    docs_df = create_documents_df(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    label_rows = [
        *((row[0], row[-1]) for row in rows * 2),
        (None, 1),
        (9001, None),
        (12345, 1),
    ]
    labels_df = with_conflicting_columns(
        create_local_df(spark, label_rows, "doc_id long, toxic int")
    )
    chain = fit_on_overall_label(
        docs_df,
        labels_df,
        seed_words={"rude": ["zurf"], "absent": ["nowhere"]},
        max_examples=300,
    )
    scored_rows = collect_sorted_rows(
        score_toxicity(
            create_documents_df(
                spark, enumerate(["kalo zurf", "kalo vexbrand", "kalo"])
            ),
            chain,
        )
    )
    label_rows = [
        (is_toxic, round(p_rude), p_absent)
        for _, is_toxic, p_rude, p_absent, _ in scored_rows
    ]
    assert label_rows == [(True, 1, 0), (True, 0, 0), (False, 0, 0)]


def test_no_documents_are_flagged_when_labels_are_empty(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    chain = fit_on_overall_label(
        docs_df, create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert set(
        collect_sorted_rows(score_toxicity(docs_df, chain), "is_toxic", "p_toxic")
    ) == {(False, 0.0)}
