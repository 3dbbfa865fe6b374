"""Linear models fitted with MLlib, stored as plain coefficients and scored with column expressions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from plumbline.functions.arrays import dot
from plumbline.functions.categories import map_values
from plumbline.functions.columns import ColumnLike, constant_array
from plumbline.models.classes import ClassCounts
from plumbline.models.network import Network
from plumbline.models.shards import as_array_column, as_matrix
from plumbline.runtime import materialize, create_local_df

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-12
# Variance thresholds, absolute and relative to the largest, below which a component is treated as constant.
SMALLEST_VARIANCE = 1e-14
SMALLEST_VARIANCE_SHARE = 1e-6
# Each iteration is a Spark job, so avoid the overhead of many tasks on a small table.
MIN_ROWS_PER_TASK = 20_000
# The bias of a class without training rows; its probability underflows to 0.
ABSENT_CLASS_LOGIT = -1e9


@dataclass(frozen=True)
class LinearModel:
    """Coefficients and intercept, with the solver's iteration count and convergence status."""

    coefficients: Sequence[float]
    intercept: float
    iterations: int = 0
    converged: bool = True

    @classmethod
    def from_frame(cls, df: DataFrame) -> LinearModel:
        """Restore a model from a DataFrame produced by :meth:`to_frame`."""
        return cls(**df.first().asDict())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame."""
        row = (list(self.coefficients), self.intercept, self.iterations, self.converged)
        schema = "coefficients array<double>, intercept double, iterations int, converged boolean"
        return create_local_df(spark, [row], schema)

    def predict(self, values: ColumnLike, indices: ColumnLike | None = None) -> Column:
        """Return the linear predictor for a feature array. For sparse input, also pass the feature ``indices``."""
        coefficients = constant_array(self.coefficients, "double")
        selected = (
            coefficients
            if indices is None
            else F.transform(indices, lambda i: F.get(coefficients, i))
        )
        return dot(values, selected) + self.intercept

    def probability(
        self, values: ColumnLike, indices: ColumnLike | None = None
    ) -> Column:
        """Return the probability of label 1, treating :meth:`predict` as its log-odds."""
        return 1 / (1 + F.exp(-self.predict(values, indices)))


def fit_logistic(
    train_df: DataFrame, c: float = 1.0, counts: ClassCounts | None = None
) -> LinearModel:
    """Fit a logistic regression of a 0/1 ``label`` on ``features``, with balanced class weights.

    Minimises half the squared L2 norm of the coefficients plus ``c`` times the weighted sum of the losses. The
    intercept is not penalised and the features are not rescaled. Raises if a class is absent.
    Passing precomputed class ``counts`` saves a pass over the data.
    """
    counts = (counts or ClassCounts.of(train_df)).require_all()
    (coefficients,), (intercept,), iterations = _fit_balanced(
        train_df, counts, "binomial", c
    )
    return LinearModel(
        coefficients.tolist(), float(intercept), iterations, iterations < MAX_ITERATIONS
    )


def fit_head(train_df: DataFrame) -> LinearModel:
    """Fit a binary classification head on an array of hidden-layer activations, using :func:`fit_logistic`.

    The activations are nearly collinear, so they are whitened first; the fit then converges in a few dozen iterations.
    """
    counts = ClassCounts.of(train_df).require_all()
    whitening, whitened_df = _whiten(train_df)
    model = fit_logistic(whitened_df, counts=counts)
    return replace(model, coefficients=(whitening @ model.coefficients).tolist())


def fit_softmax(train_df: DataFrame, classes: Sequence[Any]) -> Network:
    """Fit the multiclass version of :func:`fit_head` as a single-layer network; raise if it does not converge.

    A class without training rows is never predicted.
    """
    counts = ClassCounts.of(train_df, classes=classes)
    if len(counts.rows) < 2:
        raise ValueError("The training rows must hold at least two classes.")
    whitening, whitened_df = _whiten(train_df)
    coefficients, intercepts, iterations = _fit_balanced(
        whitened_df, counts, "multinomial", 1.0
    )
    if iterations >= MAX_ITERATIONS:
        raise ValueError(f"The head did not converge in {MAX_ITERATIONS} iterations.")
    observed_indices = [classes.index(name) for name in counts.rows]
    weights = np.zeros((len(whitening), len(classes)))
    biases = np.full(len(classes), ABSENT_CLASS_LOGIT)
    weights[:, observed_indices], biases[observed_indices] = (
        whitening @ coefficients.T,
        intercepts,
    )
    return Network([(weights, biases)])


def fit_ridge_path(
    train_df: DataFrame, penalties: Sequence[float]
) -> list[LinearModel]:
    """Fit a ridge regression of ``label`` on the ``features`` array for each penalty, in one pass over the data.

    Each minimises the mean squared error plus the penalty times the squared L2 norm of the standardised coefficients.
    """
    means, covariance = _compute_mean_and_covariance(
        train_df.select(F.array_append("features", F.col("label")))
    )
    gram = covariance[:-1, :-1]
    cross_covariance = covariance[:-1, -1]
    variances = np.where(gram.diagonal() > SMALLEST_VARIANCE, gram.diagonal(), 1)
    solutions = (
        np.linalg.solve(gram + penalty * np.diag(variances), cross_covariance)
        for penalty in penalties
    )
    return [
        LinearModel(weights.tolist(), float(means[-1] - means[:-1] @ weights))
        for weights in solutions
    ]


def _fit_balanced(
    df: DataFrame, counts: ClassCounts, family: str, c: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Fit with balanced class weights; return the per-class coefficients and intercepts, and the iteration count."""
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    weighted_df = df.select(
        map_values(
            "label", {name: index for index, name in enumerate(counts.rows)}
        ).alias("label"),
        counts.weight().alias("weight"),
        (array_to_vector(F.col("features")) if is_array else F.col("features")).alias(
            "features"
        ),
    )
    # MLlib averages the losses, and the balanced weights sum to the number of rows.
    estimator = LogisticRegression(
        family=family,
        weightCol="weight",
        regParam=1 / (c * counts.total),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(
        materialize(weighted_df).coalesce(1 + counts.total // MIN_ROWS_PER_TASK)
    )
    return (
        model.coefficientMatrix.toArray(),
        model.interceptVector.toArray(),
        model.summary.totalIterations,
    )


def _whiten(train_df: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Return a PCA whitening matrix that zeroes out constant components, and the whitened DataFrame."""
    variances, eigenvectors = np.linalg.eigh(
        _compute_mean_and_covariance(train_df.select("features"))[1]
    )
    has_variance = variances > max(
        SMALLEST_VARIANCE, SMALLEST_VARIANCE_SHARE * variances[-1]
    )
    whitening = (
        eigenvectors * has_variance / np.sqrt(np.where(has_variance, variances, 1))
    )

    @F.arrow_udf("array<double>")
    def whiten(features: pa.Array) -> pa.Array:
        return as_array_column(as_matrix(features) @ whitening)

    return whitening, train_df.select("label", whiten("features").alias("features"))


def _compute_mean_and_covariance(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix of a single array column. Only summed cross-products are collected."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        augmented = (
            np.column_stack([as_matrix(batch[0]), np.ones(len(batch))])
            for batch in batches
        )
        sums = np.ravel(sum(matrix.T @ matrix for matrix in augmented)).astype(float)
        yield pa.record_batch({"cell": np.arange(len(sums)), "total": sums})

    gram_df = (
        df.toDF("values")
        .mapInArrow(sum_products, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = gram_df.toArrow().sort_by("cell")[1].to_numpy()
    moments = totals.reshape(math.isqrt(len(totals)), -1) / totals[-1]
    means = moments[-1, :-1]
    return means, moments[:-1, :-1] - np.outer(means, means)
