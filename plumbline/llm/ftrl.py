"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURE_RANGE = (0.01, 100.0)
BISECTION_STEPS = 50


class Example(NamedTuple):
    """A labelled sparse vector. Indices in ``features`` must be unique."""

    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates and an elastic-net penalty.

    ``l1`` keeps the weights of uninformative features at exactly zero, and ``l2`` shrinks the others.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train on the examples in the given order and return weights of shape ``(n_features, n_classes)``."""
        adjusted_grad_sum, squared_grad_sum = np.zeros(
            (2, n_features, n_classes), np.float32
        )
        for _ in range(self.epochs):
            for features, values, label in examples:
                old_sq_sum = squared_grad_sum[features]
                weights = self._weights(adjusted_grad_sum[features], old_sq_sum)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                new_sq_sum = old_sq_sum + gradient**2
                adjusted_grad_sum[features] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
                squared_grad_sum[features] = new_sq_sum
        return self._weights(adjusted_grad_sum, squared_grad_sum)

    def _weights(
        self, adjusted_grad_sum: np.ndarray, squared_grad_sum: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = adjusted_grad_sum - np.clip(
            adjusted_grad_sum, -self.l1, self.l1
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sum)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on a holdout set (Guo et al., 2017), or 1 if it is empty.

    Targets are smoothed as in Platt scaling, so a perfectly classified sample does not drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    targets = (1 + len(labels) * np.eye(logits.shape[1])[labels]) / (
        len(labels) + logits.shape[1]
    )
    low, high = TEMPERATURE_RANGE
    for _ in range(BISECTION_STEPS):
        middle = (low * high) ** 0.5
        overconfident = np.sum((softmax(logits / middle) - targets) * logits) > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return middle
