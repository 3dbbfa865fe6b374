"""Probability calibration for classifiers using temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.arrays import dot, total
from plumbline.functions.columns import ColumnLike, as_column
from plumbline.runtime import create_local_df

COLDEST, HOTTEST = 0.05, 20.0
# Each grid search pass narrows the range to one grid interval, ending at about a millionth of the initial range.
TEMPERATURES_PER_PASS, PASSES = 17, 5


def softmax_with_temperature(scores: ColumnLike, temperature: ColumnLike) -> Column:
    """Divide an array of scores by the temperature and apply softmax."""
    scores = as_column(scores)
    exp_scores = F.transform(
        scores,
        lambda score: F.exp((score - F.array_max(scores)) / as_column(temperature)),
    )
    return F.zip_with(
        exp_scores,
        F.array_repeat(total(exp_scores), F.size(scores)),
        lambda exp_score, exp_sum: exp_score / exp_sum,
    )


def fit_temperatures(scored_df: DataFrame, model_col: str) -> dict[str, float]:
    """Find the temperature in [0.05, 20] that minimizes each model's log loss, or 1 if the loss is constant.

    ``scored_df`` must have a ``scores`` array and ``truth``, the index of the true class. The loss is convex
    in the inverse temperature, so each pass over the rows narrows the interval where its gradient changes sign.
    """
    margins_df = scored_df.selectExpr(
        f"{model_col} AS model",
        "transform(scores, score -> score - scores[truth]) AS margins",
    )
    constant_loss_flags = (
        margins_df.groupBy("model")
        .agg(F.expr("every(array_min(margins) = array_max(margins))"))
        .collect()
    )
    temperatures = {
        name: 1.0 for name, is_constant in constant_loss_flags if is_constant
    }
    search_ranges = {
        name: (COLDEST, HOTTEST)
        for name, is_constant in constant_loss_flags
        if not is_constant
    }
    for _ in range(PASSES):
        grids = {
            name: np.geomspace(*bounds, TEMPERATURES_PER_PASS)
            for name, bounds in search_ranges.items()
        }
        for name, gradients in _compute_loss_gradients(margins_df, grids).items():
            num_below_optimum = np.count_nonzero(gradients > 0)
            bracket = [
                max(num_below_optimum - 1, 0),
                min(num_below_optimum, len(gradients) - 1),
            ]
            search_ranges[name] = grids[name][bracket]
            temperatures[name] = float(
                np.interp(0, -gradients[bracket], search_ranges[name])
            )
    return temperatures


def _compute_loss_gradients(
    margins_df: DataFrame, grids: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute each model's loss gradient with respect to inverse temperature at every point of its grid."""
    grid_rows = [(name, grid.tolist()) for name, grid in grids.items()]
    grids_df = create_local_df(
        margins_df.sparkSession, grid_rows, "model string, grid array<double>"
    )
    joined_df = margins_df.join(F.broadcast(grids_df), "model")
    gradients_df = (
        joined_df.selectExpr(
            "model", "margins", "posexplode(grid) AS (step, temperature)"
        )
        .groupBy("model", "step")
        .agg(F.sum(dot(softmax_with_temperature("margins", "temperature"), "margins")))
    )
    gradient_rows = sorted(gradients_df.collect())
    return {
        name: np.array(
            [gradient for model, _, gradient in gradient_rows if model == name]
        )
        for name in grids
    }
