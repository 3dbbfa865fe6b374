"""Piecewise linear trend with weekly and yearly seasonality for one daily series (Taylor and Letham, 2018)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DAYS_PER_YEAR = 365.25
# Prior standard deviations, with values scaled to at most 1 and the history scaled to length 1.
TREND_SCALE = 5.0
WEEKLY_SCALE = 10.0
# With under a year of history, yearly seasonality can mimic the trend. A tight prior prevents large offsetting terms.
YEARLY_SCALE = 0.05
MAX_IRLS_ITERATIONS = 30


@dataclass(frozen=True)
class TrendSeasonalityModel:
    """Additive forecasting model with evenly spaced trend changepoints in the first 80% of the history.

    A Laplace prior with scale ``change_scale`` shrinks the slope changes, most of them to zero.
    """

    changepoints: int = 25
    change_scale: float = 0.05
    weekly_harmonics: int = 3
    yearly_harmonics: int = 10

    def forecast(
        self, history: np.ndarray, horizon: int
    ) -> tuple[dict[str, float], np.ndarray]:
        """Fit the model to ``history`` and return the parameters by name and the next ``horizon`` values."""
        n_obs = len(history)
        y_scale = np.abs(history).max() or 1.0
        days = np.arange(n_obs + horizon)
        knots = np.unique(
            np.linspace(0, int(0.8 * n_obs) - 1, self.changepoints + 1)
            .round()
            .astype(int)
        )[1:]
        trend = {"slope": days} | {
            f"slope_change_day_{knot}": np.maximum(days - knot, 0) for knot in knots
        }
        weekly = _build_fourier_terms("weekly", days / 7, self.weekly_harmonics)
        yearly = _build_fourier_terms(
            "yearly", days / DAYS_PER_YEAR, self.yearly_harmonics
        )
        terms = {"level": np.ones(len(days))} | trend | weekly | yearly
        design_matrix = np.column_stack(list(terms.values()))

        prior_scales = np.concatenate(
            [
                [TREND_SCALE, TREND_SCALE / (n_obs - 1)],
                np.full(len(knots), self.change_scale / (n_obs - 1)),
                np.full(len(weekly), WEEKLY_SCALE),
                np.full(len(yearly), YEARLY_SCALE),
            ]
        )
        is_changepoint = np.array([name.startswith("slope_change") for name in terms])
        median = np.median(history)
        weights = (
            y_scale
            * prior_scales
            * _fit_map_weights(
                design_matrix[:n_obs] * prior_scales,
                (history - median) / y_scale,
                is_changepoint,
            )
        )
        weights[0] += median
        return dict(zip(terms, weights.tolist())), design_matrix[n_obs:] @ weights


def _build_fourier_terms(
    prefix: str, cycles: np.ndarray, harmonics: int
) -> dict[str, np.ndarray]:
    return {
        f"{prefix}_{trig_fn.__name__}{harmonic}": trig_fn(2 * np.pi * harmonic * cycles)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (np.sin, np.cos)
    }


def _fit_map_weights(
    design_matrix: np.ndarray, target: np.ndarray, is_sparse: np.ndarray
) -> np.ndarray:
    """Estimate MAP weights under standard normal priors, or unit Laplace priors where ``is_sparse``.

    Uses iteratively reweighted least squares: at convergence, a ridge penalty of ``1 / |weight|`` equals the Laplace prior.
    """
    xtx = design_matrix.T @ design_matrix
    xty = design_matrix.T @ target
    penalty = np.ones(len(xty))
    noise_variance = target.var()
    for _ in range(MAX_IRLS_ITERATIONS):
        weights = np.linalg.solve(
            xtx + np.diag(max(noise_variance, 1e-8) * penalty), xty
        )
        noise_variance = np.mean((target - design_matrix @ weights) ** 2)
        penalty[is_sparse] = 1 / (np.abs(weights[is_sparse]) + 1e-8)
    return weights
