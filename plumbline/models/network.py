"""A dense neural network, with weights stored in a table and inference exposed as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike
from plumbline.models.shards import as_array_column, as_matrix
from plumbline.runtime import create_local_df
from plumbline.sources.schemas import NETWORK_WEIGHTS

Layer = tuple[np.ndarray, np.ndarray]

# Networks are sent to every task, so limit the total number of weights in a table (160 MB).
MAX_WEIGHTS = 20_000_000

RELU, SIGMOID = "relu", "sigmoid"
ACTIVATIONS = {
    RELU: lambda x: np.maximum(x, 0),
    SIGMOID: lambda x: (1 + np.tanh(x / 2)) / 2,
}
# The derivative of each activation, in terms of its output.
ACTIVATION_DERIVATIVES = {
    RELU: lambda outputs: outputs > 0,
    SIGMOID: lambda outputs: outputs * (1 - outputs),
}


@dataclass(frozen=True, eq=False)
class Network:
    """A feedforward network of ``(weights, biases)`` layers, with one activation per hidden layer and a softmax output.

    A weight matrix has one row per input and one column per unit.
    """

    layers: Sequence[Layer]
    activations: Sequence[str] = ()

    @classmethod
    def untrained(cls, sizes: Sequence[int], seed: int) -> Network:
        """Initialise a sigmoid network with random weights, and biases that centre the previous layer's activations."""
        rng = np.random.default_rng(seed)
        first, *rest = (
            rng.normal(0, (2 / m) ** 0.5, (m, n)) for m, n in pairwise(sizes)
        )
        layers = [
            (first, np.zeros(sizes[1])),
            *((2 * weights, -weights.sum(axis=0)) for weights in rest),
        ]
        return cls(layers, [SIGMOID] * len(rest))

    @property
    def sizes(self) -> list[int]:
        """The input size, followed by the number of units in each layer."""
        return [len(self.layers[0][0]), *(len(biases) for _, biases in self.layers)]

    @property
    def weights(self) -> np.ndarray:
        """The flattened parameter vector: each layer's weights followed by its biases."""
        return np.concatenate(
            [params.ravel() for layer in self.layers for params in layer]
        )

    def with_weights(self, weights: np.ndarray) -> Network:
        """Return a network with the same architecture and the given :attr:`weights`."""
        ends = np.cumsum(
            [(n_inputs + 1) * n_units for n_inputs, n_units in pairwise(self.sizes)]
        )
        blocks = [
            block.reshape(-1, n_units)
            for block, n_units in zip(np.split(weights, ends[:-1]), self.sizes[1:])
        ]
        return Network([(block[:-1], block[-1]) for block in blocks], self.activations)

    def to_frame(self, spark: SparkSession, name: str) -> DataFrame:
        """Serialise to one row per unit, in the schema that :func:`read_networks` expects."""
        units = [
            (
                name,
                layer_no,
                unit_no,
                float(bias),
                weights[:, unit_no].tolist(),
                activation,
            )
            for layer_no, ((weights, biases), activation) in enumerate(
                zip_longest(self.layers, self.activations), 1
            )
            for unit_no, bias in enumerate(biases)
        ]
        return create_local_df(spark, units, NETWORK_WEIGHTS.ddl)

    def standardising(self, means: np.ndarray, stddevs: np.ndarray) -> Network:
        """Return a network that accepts raw inputs, by folding the training standardisation into the first layer."""
        (weights, biases), *other_layers = self.layers
        first_layer = weights / stddevs[:, None], biases - (means / stddevs) @ weights
        return Network([first_layer, *other_layers], self.activations)

    def hidden(self, inputs: ColumnLike, divisor: float = 1.0) -> Column:
        """Return the last hidden layer's activations for an array column divided by ``divisor``. Nulls propagate."""
        return _apply_array_udf(
            lambda batch: self._values(batch / divisor)[-2], self.sizes[0], inputs
        )

    def scores(self, inputs: ColumnLike, divisor: float = 1.0) -> Column:
        """Return the logits for an array column divided by ``divisor``. Nulls propagate."""
        return _apply_array_udf(
            lambda batch: self._values(batch / divisor)[-1], self.sizes[0], inputs
        )

    def probabilities(self, inputs: ColumnLike, divisor: float = 1.0) -> Column:
        """Return the class probabilities for an array column divided by ``divisor``. Nulls propagate."""
        return _apply_array_udf(
            lambda batch: softmax(self._values(batch / divisor)[-1]),
            self.sizes[0],
            inputs,
        )

    def saliency(self, inputs: ColumnLike, divisor: float = 1.0) -> Column:
        """Return each feature's gradient-times-input attribution for the logit of the predicted class."""

        def compute_saliency(batch: np.ndarray) -> np.ndarray:
            *values, logits = self._values(batch / divisor)
            gradients = self.layers[-1][0].T[logits.argmax(axis=1)]
            for (weights, _), activation, outputs in reversed(
                list(zip(self.layers, self.activations, values[1:]))
            ):
                gradients = (
                    gradients * ACTIVATION_DERIVATIVES[activation](outputs)
                ) @ weights.T
            return gradients * values[0]

        return _apply_array_udf(compute_saliency, self.sizes[0], inputs)

    def _values(self, batch: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the inputs, each hidden layer's activations and the logits."""
        values = [batch]
        for layer, activation in zip(self.layers[:-1], self.activations, strict=True):
            values.append(ACTIVATIONS[activation](_apply_layer(layer, values[-1])))
        return [*values, _apply_layer(self.layers[-1], values[-1])]


def read_networks(units_df: DataFrame) -> dict[str, Network]:
    """Load networks from a table with one row per unit, ordered by name; raise if layers are inconsistent."""
    n_weights = units_df.agg(F.sum(F.array_size("weights") + 1)).collect()[0][0] or 0
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"The networks have {n_weights} weights; at most {MAX_WEIGHTS} can be sent to the tasks."
        )
    rows = sorted(
        units_df.collect(), key=lambda unit: (unit.network, unit.layer_no, unit.unit_no)
    )
    return {
        name: _build_network(name, list(group))
        for name, group in groupby(rows, lambda unit: unit.network)
    }


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_network(name: str, rows: list[Row]) -> Network:
    layers: list[Layer] = []
    activations = []
    for layer_no, group in groupby(rows, lambda unit: unit.layer_no):
        units = list(group)
        n_inputs = len(layers[-1][1]) if layers else len(units[0].weights)
        if layer_no != len(layers) + 1 or [unit.unit_no for unit in units] != list(
            range(len(units))
        ):
            raise ValueError(
                f"Network {name}: layers or units are missing or repeated at layer {layer_no}."
            )
        if any(len(unit.weights) != n_inputs for unit in units):
            raise ValueError(
                f"Network {name}: every unit of layer {layer_no} needs {n_inputs} weights."
            )
        layers.append(
            (
                np.array([unit.weights for unit in units]).T,
                np.array([unit.bias for unit in units]),
            )
        )
        activations.append(units[0].activation or RELU)
    return Network(layers, activations[:-1])


def _apply_layer(layer: Layer, batch: np.ndarray) -> np.ndarray:
    # Multiply row by row: with a single matrix product, rounding would depend on a row's position in the batch.
    weights, biases = layer
    return (batch[:, None, :] @ np.asfortranarray(weights))[:, 0] + biases


def _apply_array_udf(
    func: Callable[[np.ndarray], np.ndarray], n_features: int, inputs: ColumnLike
) -> Column:
    def process_batch(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch)
        return as_array_column(
            func(matrix.reshape(len(matrix), n_features)), batch.is_valid()
        )

    # Marked non-deterministic only to stop the optimiser from evaluating the UDF twice.
    return F.arrow_udf(process_batch, "array<double>").asNondeterministic()(inputs)
