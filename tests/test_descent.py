"""Tests for gradient descent on packed rows, using MLlib as the reference."""

from __future__ import annotations

import numpy as np
import pytest

from plumbline.models import descent, training
from plumbline.models.network import Network, softmax
from plumbline.models.training import TrainingSchedule, train_network
from tests.test_models import XOR_LABELS, POINTS, create_training_df, flatten_parameters


@pytest.mark.parametrize("tolerance", [1e-6, 0.5], ids=["all steps", "settles early"])
def test_multi_shard_training_on_packed_rows_matches_mllib(
    spark, monkeypatch, tolerance
):
    indices = np.arange(800) % len(POINTS)
    df = create_training_df(spark, POINTS[indices], XOR_LABELS[indices])
    initial_network = Network.untrained([3, 8, 4, 2], seed=1)
    schedule = TrainingSchedule(12, 6, step_size=0.5, tolerance=tolerance)
    expected = train_network(df, ["id"], initial_network, schedule).by_epoch
    monkeypatch.setattr(training, "shard_count", lambda *_: 5)
    monkeypatch.delattr(training, "MultilayerPerceptronClassifier")
    actual = train_network(
        df.repartition(3), ["id"], initial_network, schedule
    ).by_epoch
    assert list(actual) == [6, 12]
    assert all(
        np.allclose(
            flatten_parameters(actual[epoch]),
            flatten_parameters(expected[epoch]),
            rtol=0,
            atol=1e-6,
        )
        for epoch in actual
    )


@pytest.mark.parametrize("sizes", [[3, 2], [3, 5, 3], [3, 8, 4, 2]])
def test_summed_gradient_matches_finite_differences_of_sigmoid_network_loss(
    monkeypatch, sizes
):
    rng = np.random.default_rng(0)
    network = Network.untrained(sizes, seed=1)
    n_rows = descent.ROWS_PER_BATCH + 7
    labels = rng.integers(0, sizes[-1], n_rows, np.int32)
    sample_weights = rng.integers(1, 4, n_rows).astype(np.float32)
    features = rng.normal(size=(n_rows, 3)).astype(np.float32)

    def compute_loss(weights):
        probs = softmax(network.with_weights(weights)._values(features)[-1])
        return -sample_weights @ np.log(probs[np.arange(n_rows), labels])

    perturbations = 1e-5 * np.eye(len(network.weights))
    expected = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-5
        for delta in perturbations
    ]
    exp_input_sizes, exp = [], np.exp
    monkeypatch.setattr(
        np,
        "exp",
        lambda values, **kwargs: exp_input_sizes.append(values.size)
        or exp(values, **kwargs),
    )
    (actual,) = descent._sum_gradients(
        network.layers,
        [(labels.tobytes(), sample_weights.tobytes(), features.tobytes())],
    )
    assert np.allclose(actual, expected, rtol=0, atol=1e-6 * n_rows)
    assert sum(exp_input_sizes) == n_rows * sizes[-1]


def test_packed_rows_are_cached_deserialized_with_disk_spill(spark):
    with descent.packed_rows(
        create_training_df(spark, POINTS, XOR_LABELS), 2
    ) as packed:
        assert (
            packed.getStorageLevel().deserialized and packed.getStorageLevel().useDisk
        )


def test_full_batches_in_a_task_reuse_cache_aligned_buffers(monkeypatch):
    n_rows = 2 * descent.ROWS_PER_BATCH + 7
    tanh_inputs = []
    tanh = np.tanh
    shard = (
        np.zeros(n_rows, np.int32),
        np.ones(n_rows, np.float32),
        np.ones((n_rows, 3), np.float32),
    )
    monkeypatch.setattr(
        np,
        "tanh",
        lambda units, **kwargs: tanh_inputs.append(units) or tanh(units, **kwargs),
    )
    list(
        descent._sum_gradients(
            Network.untrained([3, 5, 2], seed=1).layers, [tuple(map(bytes, shard))] * 2
        )
    )
    addresses = {
        unit.ctypes.data for units in tanh_inputs for unit in units if len(unit) > 7
    }
    assert len(addresses) == 5 and all(address % 64 == 0 for address in addresses)
