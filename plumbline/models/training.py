"""Dense network training with MLlib's multilayer perceptron, or equivalent gradient descent on packed rows.

Every step uses the full-batch gradient, so the number of partitions affects only the
floating-point summation order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.arrays import argmax
from plumbline.models.descent import descend, packed_rows
from plumbline.models.network import SIGMOID, Network
from plumbline.models.shards import shard_count
from plumbline.operators.ordering import with_position
from plumbline.runtime import materialize

SEED = 42
BLOCK_SIZES = range(128, 15, -1)
# Work per task (rows times weights), large enough to justify scheduling a task at every step.
MULTIPLICATIONS_PER_TASK = 60_000_000


@dataclass(frozen=True)
class TrainingSchedule:
    """Training settings: at most ``epochs`` steps, with a weight snapshot every ``report_every`` steps.

    The optimizer is L-BFGS, or plain gradient descent if ``step_size`` is set. The perceptron has no weight
    regularization, so noisy labels need gradient descent, which fits the signal long before it overfits the noise.
    """

    epochs: int
    report_every: int
    step_size: float | None = None
    tolerance: float = 1e-6


@dataclass(frozen=True)
class TrainedNetwork:
    """Network snapshots for each reported epoch, and the rows to evaluate them on."""

    by_epoch: Mapping[int, Network]
    rows: DataFrame

    @property
    def network(self) -> Network:
        """The final network."""
        return self.by_epoch[max(self.by_epoch)]

    @property
    def history(self) -> DataFrame:
        """Row count, cross-entropy and accuracy of both splits per reported epoch; values repeat after convergence."""
        epochs_by_network = {
            net: list(epochs)
            for net, epochs in groupby(self.by_epoch, self.by_epoch.get)
        }
        predictions = (
            F.struct(F.lit(epochs), net.probabilities("features"))
            for net, epochs in epochs_by_network.items()
        )
        scored_df = self.rows.select(
            "split", "label", F.inline(F.array(*predictions)).alias("epochs", "p")
        )
        metrics = {
            "loss": -F.log(F.get("p", "label") + 1e-9),
            "accuracy": (argmax("p") == F.col("label")).cast("int"),
        }
        split_filters = {
            name: F.col("split") == name for name in ("train", "validation")
        }
        metrics_df = scored_df.groupBy("epochs").agg(
            *(
                F.count_if(in_split).alias(f"n_{split}")
                for split, in_split in split_filters.items()
            ),
            *(
                F.avg(F.when(in_split, value)).alias(f"{split}_{name}")
                for name, value in metrics.items()
                for split, in_split in split_filters.items()
            ),
        )
        return metrics_df.select(
            F.explode("epochs").alias("epoch"), *metrics_df.columns[1:]
        ).orderBy("epoch")


def train_network(
    rows: DataFrame, ids: Sequence[str], start: Network, schedule: TrainingSchedule
) -> TrainedNetwork:
    """Train the initial network ``start`` on rows whose ``split`` is 'train', holding out 'validation' for evaluation.

    Rows must have unique ``ids``, a ``features`` array and a zero-based class index in ``label``.
    """
    if set(start.activations) - {SIGMOID}:
        raise ValueError("Only sigmoid layers can be trained.")
    train = rows.filter("split = 'train'").select(*ids, "label", "features")
    if not (num_rows := train.count()):
        raise ValueError("There are no training rows.")
    num_shards = shard_count(
        num_rows,
        sum(inputs * units for inputs, units in pairwise(start.sizes)),
        MULTIPLICATIONS_PER_TASK,
    )
    # MLlib has less overhead per step, but is several times slower per row.
    if schedule.step_size and num_shards > 1:
        with packed_rows(train, num_shards) as packed:
            by_epoch = _run_schedule(
                schedule,
                start,
                partial(
                    descend, packed, num_rows, schedule.step_size, schedule.tolerance
                ),
            )
    else:
        by_epoch = _run_schedule(
            schedule,
            start,
            partial(
                _fit_perceptron,
                *_partition_into_blocks(train, ids, num_rows, num_shards),
                schedule,
            ),
        )
    return TrainedNetwork(by_epoch, rows.filter("split IN ('train', 'validation')"))


def _run_schedule(
    schedule: TrainingSchedule,
    network: Network,
    train_fn: Callable[[Network, int], tuple[Network, bool]],
) -> dict[int, Network]:
    """Return the network at each reported epoch. ``train_fn`` runs n steps and returns ``(network, converged)``."""
    by_epoch, converged = {}, False
    for prev_epoch, epoch in pairwise(
        [*range(0, schedule.epochs, schedule.report_every), schedule.epochs]
    ):
        if not converged:
            network, converged = train_fn(network, epoch - prev_epoch)
        by_epoch[epoch] = network
    return by_epoch


def _fit_perceptron(
    blocks_df: DataFrame,
    block_size: int,
    schedule: TrainingSchedule,
    network: Network,
    steps: int,
) -> tuple[Network, bool]:
    estimator = MultilayerPerceptronClassifier(
        layers=network.sizes, blockSize=block_size, tol=schedule.tolerance
    )
    if schedule.step_size:
        estimator.setSolver("gd").setStepSize(schedule.step_size)
    model = (
        estimator.setMaxIter(steps)
        .setInitialWeights(Vectors.dense(network.weights))
        .fit(blocks_df)
    )
    return (
        network.with_weights(model.weights.toArray()),
        model.summary().totalIterations < steps,
    )


def _partition_into_blocks(
    train: DataFrame, ids: Sequence[str], num_rows: int, num_shards: int
) -> tuple[DataFrame, int]:
    """Repartition the rows on block boundaries and return them with the block size.

    MLlib averages over blocks, so rows in a partial block at the end of a partition would be overweighted. Assigning
    whole blocks round-robin leaves at most one partial block, and the block size is chosen to make it nearly full.
    """
    block_size = min(BLOCK_SIZES, key=lambda size: -num_rows % size / size)
    partitioned_df = with_position(train, [], ids).repartitionById(
        num_shards, F.expr(f"int((position - 1) div {block_size} % {num_shards})")
    )
    vectors_df = partitioned_df.sortWithinPartitions("position").select(
        "label", array_to_vector(partitioned_df.features).alias("features")
    )
    return materialize(vectors_df), block_size
