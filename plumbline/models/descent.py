"""Gradient descent for a sigmoid network on a large table.

The rows stay on the executors as packed matrices. A step is one job, in which every task sums the gradient of all
its rows. Products are in single precision; their totals and the weights are kept in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from plumbline.models.network import Layer, Network
from plumbline.models.shards import as_matrix, repartition_by_id
from plumbline.runtime import materialize

# The rows that go through the network together; their activations should fit the processor's cache.
# As a multiple of 16, it gives each unit whole cache lines, so that no vector instruction straddles two.
ROWS_PER_BATCH = 1_872


@contextmanager
def packed_rows(train: DataFrame, shards: int) -> Iterator[RDD]:
    """The labels, copies and features of each shard as bytes, kept on the executors in a partition per core.

    Equal rows, such as those that oversampling adds, are held once and count as often as they occur.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            rows = pa.Table.from_batches(shard)
            labels = np.asarray(rows["label"], np.int32)
            copies = np.asarray(rows["count"], np.float32)
            arrays = {
                "labels": labels,
                "copies": copies,
                "features": as_matrix(rows["features"], np.float32),
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in arrays.items()}
            )

    dealt = repartition_by_id(
        train.groupBy("label", "features").count(), ["label", "features"], shards
    )
    stored = materialize(
        dealt.mapInArrow(pack, "labels binary, copies binary, features binary")
    )
    packed = stored.coalesce(
        train.sparkSession.sparkContext.defaultParallelism
    ).rdd.map(tuple)
    try:
        # A serialised level would have every step decompress all rows again.
        yield packed.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        packed.unpersist()


def descend(
    packed: RDD,
    count: int,
    step_size: float,
    tolerance: float,
    network: Network,
    steps: int,
) -> tuple[Network, bool]:
    """The network after so many steps on the mean cross-entropy of ``count`` rows, and whether it settled before.

    As in MLlib, it has settled once a step after the first moves the weights by less than that share of their length.
    """
    for step in range(1, steps + 1):
        sums = packed.mapPartitions(partial(_sum_gradients, network.layers)).collect()
        move = step_size / count * np.sum(sums, axis=0)
        network = network.with_weights(weights := network.weights - move)
        if 1 < step < steps and np.linalg.norm(move) < tolerance * max(
            np.linalg.norm(weights), 1
        ):
            return network, True
    return network, False


def _sum_gradients(
    layers: Sequence[Layer], shards: Iterable[tuple[bytes, bytes, bytes]]
) -> Iterator[np.ndarray]:
    """The gradient over some shards, in the order of :attr:`Network.weights`.

    A sigmoid is ``(1 + tanh(sum / 2)) / 2``. The halves, the shift and the biases are folded into the weights once,
    so that a row costs one product and one ``tanh`` per layer; the same linear map takes the gradient back.
    """
    folds = [
        _sigmoid_to_tanh_matrix(len(weights), n > 0, n < len(layers) - 1)
        for n, (weights, _) in enumerate(layers)
    ]
    folded = [
        (fold @ np.vstack(layer)).astype(np.float32)
        for fold, layer in zip(folds, layers)
    ]
    totals = [np.zeros(weights.shape) for weights in folded]
    classes = np.arange(folded[-1].shape[1], dtype=np.int32)
    usual = _allocate_buffers(folded, ROWS_PER_BATCH)
    for labels, copies, features in shards:
        labels = np.frombuffer(labels, np.int32)
        copies = np.frombuffer(copies, np.float32)
        features = np.frombuffer(features, np.float32).reshape(len(labels), -1)
        targets = (labels == classes[:, None]).astype(np.float32)
        for first in range(0, len(labels), ROWS_PER_BATCH):
            rows = slice(first, first + ROWS_PER_BATCH)
            left = len(labels) - first
            values, errors = (
                usual if left >= ROWS_PER_BATCH else _allocate_buffers(folded, left)
            )
            values[0][:-1] = features[rows].T
            _accumulate_gradient(
                totals, folded, values, errors, targets[:, rows], copies[rows]
            )
    yield np.concatenate(
        [(fold.T @ total).ravel() for fold, total in zip(folds, totals)]
    )


def _sigmoid_to_tanh_matrix(
    inputs: int, reads_hidden: bool, is_hidden: bool
) -> np.ndarray:
    """The matrix that turns a sigmoid network's layer, with its biases as the last row, into a tanh network's."""
    fold = np.eye(inputs + 1)
    if reads_hidden:
        fold[:-1] /= 2
        fold[-1, :-1] = 0.5
    return fold / 2 if is_hidden else fold


def _allocate_buffers(
    layers: list[np.ndarray], rows: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per layer, a column per row for what it reads, which ends in a 1, and for the errors of its units."""

    def ones(lines: int) -> np.ndarray:
        # Unlike NumPy's, Arrow's memory starts at a cache line.
        matrix = np.frombuffer(
            pa.allocate_buffer(4 * lines * rows), np.float32
        ).reshape(lines, rows)
        matrix.fill(1)
        return matrix

    return [ones(weights.shape[0]) for weights in layers], [
        ones(weights.shape[1]) for weights in layers
    ]


def _accumulate_gradient(
    totals: list[np.ndarray],
    layers: list[np.ndarray],
    values: list[np.ndarray],
    errors: list[np.ndarray],
    targets: np.ndarray,
    copies: np.ndarray,
) -> None:
    """Add a tanh network's gradient for some rows in their :func:`_room`, whose first ``values`` are the inputs."""
    for weights, below, above in zip(layers, values, values[1:]):
        units = np.matmul(weights.T, below, out=above[:-1])
        np.tanh(units, out=units)
    scores = np.matmul(layers[-1].T, values[-1], out=errors[-1])
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    scores -= targets
    scores *= copies
    for number in reversed(range(len(layers))):
        totals[number] += values[number] @ errors[number].T
        if number:
            passed = np.matmul(
                layers[number][:-1], errors[number], out=errors[number - 1]
            )
            units = values[number][:-1]
            passed *= np.subtract(1, np.square(units, out=units), out=units)
