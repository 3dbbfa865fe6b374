"""Tests for linear models and neural networks, using reference computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.models import shards, training
from plumbline.models.linear import (
    LinearModel,
    fit_head,
    fit_logistic,
    fit_ridge_path,
    fit_softmax,
)
from plumbline.models.network import ACTIVATIONS, Network, read_networks
from plumbline.models.training import TrainingSchedule, train_network
from plumbline.runtime import create_local_df
from tests.support import fit_balanced_logistic_regression

POINTS = np.random.default_rng(0).normal(size=(600, 3))
XOR_LABELS = (POINTS[:, 0] * POINTS[:, 1] > 0).astype(int)


def create_training_df(spark, features, labels):
    rows = zip(range(len(features)), features.tolist(), np.asarray(labels).tolist())
    return create_local_df(
        spark, rows, "id bigint, features array<double>, label int"
    ).withColumn("split", F.lit("train"))


def flatten_parameters(network):
    return np.concatenate(
        [param.ravel() for layer in network.layers for param in layer]
    )


def test_logistic_regression_reaches_optimum_regardless_of_feature_scale(spark):
    features = np.column_stack([POINTS * [10, 1, 0.001], np.full(600, 2.0)])
    labels = (POINTS[:, 0] + POINTS[:, 2] > 1).astype(int)
    df = create_training_df(spark, features, labels)
    model = LinearModel.from_frame(fit_logistic(df).to_frame(spark))
    actual = [
        prob
        for _, prob in sorted(df.select("id", model.probability("features")).collect())
    ]
    assert model.converged and np.allclose(
        actual, fit_balanced_logistic_regression(features, labels), atol=1e-6
    )


def test_softmax_head_never_predicts_unseen_class(spark):
    labels = np.array([0, 2, 3])[POINTS.argmax(axis=1)]
    df = create_training_df(spark, POINTS, labels)
    head = fit_softmax(df, [0, 1, 2, 3])
    probs = np.array(
        [
            row_probs
            for _, row_probs in sorted(
                df.select("id", head.probabilities("features")).collect()
            )
        ]
    )
    assert np.mean(probs.argmax(axis=1) == labels) > 0.95 and not probs[:, 1].any()


def test_head_on_collinear_features_converges_to_whitened_solution(spark):
    features = POINTS @ np.random.default_rng(1).normal(size=(3, 20)) + 5
    labels = (POINTS[:, 0] > 1).astype(int)
    df = create_training_df(spark, features, labels)
    whitened = np.linalg.qr(POINTS - POINTS.mean(axis=0)).Q * 600**0.5
    head = fit_head(df)
    actual = [
        prob
        for _, prob in sorted(df.select("id", head.probability("features")).collect())
    ]
    assert head.iterations < 100 and np.allclose(
        actual, fit_balanced_logistic_regression(whitened, labels), atol=1e-6
    )


def test_ridge_path_recovers_known_coefficients_and_shrinks_them_with_penalty(spark):
    df = create_training_df(spark, POINTS, XOR_LABELS).withColumn(
        "label", F.expr("2 * features[0] - features[2] + 3")
    )
    ols_model, ridge_model = fit_ridge_path(
        df.repartition(5, F.col("id") % 2), [0.0, 1.0]
    )
    assert np.allclose([*ols_model.coefficients, ols_model.intercept], [2, 0, -1, 3])
    assert np.allclose(ridge_model.coefficients, [1, 0, -0.5], atol=0.05)


def test_first_step_follows_full_batch_gradient(spark, monkeypatch):
    initial_network = Network.untrained([3, 4, 2], seed=1)

    def compute_loss(p):
        logits = (
            1
            / (1 + np.exp(-POINTS @ p[:12].reshape(3, 4) - p[12:16]))
            @ p[16:24].reshape(4, 2)
            + p[24:]
        )
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(600), XOR_LABELS]
        )

    gradient = np.array(
        [
            compute_loss(flatten_parameters(initial_network) + delta)
            - compute_loss(flatten_parameters(initial_network) - delta)
            for delta in np.eye(26) * 1e-6
        ]
    )
    monkeypatch.setattr(training, "shard_count", lambda *_: 3)
    step = flatten_parameters(initial_network) - flatten_parameters(
        train_network(
            create_training_df(spark, POINTS, XOR_LABELS),
            ["id"],
            initial_network,
            TrainingSchedule(1, 1),
        ).network
    )
    assert np.allclose(
        step / np.linalg.norm(step), gradient / np.linalg.norm(gradient), atol=1e-6
    )


def test_network_learns_xor_independently_of_partitioning_and_validation_labels(spark):
    df = create_training_df(spark, POINTS, XOR_LABELS).withColumn(
        "split", F.expr("IF(id < 500, 'train', 'validation')")
    )
    flipped_df = df.withColumn(
        "label", F.expr("IF(id < 500, label, 1 - label)")
    ).repartition(5)
    initial_network = Network.untrained([3, 16, 2], seed=1)
    schedule = TrainingSchedule(50, 20)
    result, flipped_result = (
        train_network(input_df, ["id"], initial_network, schedule)
        for input_df in (df, flipped_df)
    )
    history = result.history.collect()
    assert [(row.epoch, row.n_train, row.n_validation) for row in history] == [
        (n, 500, 100) for n in (20, 40, 50)
    ]
    assert history[-1].validation_accuracy > 0.9
    assert np.array_equal(
        flatten_parameters(result.network), flatten_parameters(flipped_result.network)
    )


def test_probabilities_are_independent_of_partition_count(spark, monkeypatch):
    features = np.random.default_rng(1).normal(size=(8300, 3))
    df = create_training_df(
        spark,
        features,
        (features[:, 0] * features[:, 1] + features[:, 2] > 0).astype(int),
    )
    results = []
    for n_partitions in (1, 64):
        monkeypatch.setattr(
            training, "shard_count", lambda *_, count=n_partitions: count
        )
        network = train_network(
            df, ["id"], Network.untrained([3, 8, 2], seed=1), TrainingSchedule(20, 10)
        ).network
        results.append(
            [
                probs
                for _, probs in sorted(
                    df.select("id", network.probabilities("features")).collect()
                )
            ]
        )
    assert np.allclose(*results, rtol=0, atol=1e-6)


def test_history_repeats_final_loss_after_convergence(spark):
    initial_network = Network.untrained([3, 4, 2], seed=1)
    schedule = TrainingSchedule(400, 20, tolerance=0.5)
    history_df = train_network(
        create_training_df(spark, POINTS, XOR_LABELS), ["id"], initial_network, schedule
    ).history
    assert (
        history_df.count() == 20
        and history_df.select("train_loss").distinct().count() == 1
    )


def test_shard_size_is_bounded_for_large_tables():
    assert 10**10 * 784 / shards.shard_count(10**10, 784) <= shards.VALUES_PER_SHARD


def test_inference_is_deterministic_and_propagates_nulls(spark):
    features = np.random.default_rng(0).random(300).tolist()
    df = create_local_df(
        spark, [(None,), *[(features,)] * 41], "features array<double>"
    )
    assert (
        df.select(Network.untrained([300, 33, 7], seed=1).probabilities("features"))
        .distinct()
        .count()
        == 2
    )


def test_network_serialization_round_trips_and_rejects_missing_units(spark):
    network = Network.untrained([3, 4, 2], seed=1)
    weights_df = network.to_frame(spark, "n")
    restored = read_networks(weights_df)["n"]
    assert (
        np.array_equal(flatten_parameters(restored), flatten_parameters(network))
        and restored.activations == network.activations
    )
    with pytest.raises(ValueError, match="every unit of layer 2 needs 3 weights"):
        read_networks(weights_df.filter("NOT (layer_no = 1 AND unit_no = 3)"))
    with pytest.raises(ValueError, match="missing or repeated at layer 1"):
        read_networks(weights_df.filter("NOT (layer_no = 1 AND unit_no = 1)"))


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_saliency_equals_input_times_gradient_of_predicted_class_logit(
    spark, activation
):
    network = Network(Network.untrained([3, 8, 5, 2], seed=2).layers, [activation] * 2)

    def compute_logits(x):
        for weights, biases in network.layers[:-1]:
            x = ACTIVATIONS[activation](x @ weights + biases)
        return x @ network.layers[-1][0] + network.layers[-1][1]

    argmax_indices = (np.arange(600), compute_logits(POINTS).argmax(axis=1))
    expected = [
        (compute_logits(POINTS * (1 + delta)) - compute_logits(POINTS))[argmax_indices]
        / 1e-7
        for delta in np.eye(3) * 1e-7
    ]
    actual = sorted(
        create_training_df(spark, POINTS, XOR_LABELS)
        .select("id", network.saliency("features"))
        .collect()
    )
    assert np.allclose(
        [saliency for _, saliency in actual], np.transpose(expected), atol=1e-5
    )
