"""Autoregressive statistics for a single series: the augmented Dickey-Fuller test and partial autocorrelation."""

from __future__ import annotations

import math

import numpy as np

# A column is linearly dependent if its component orthogonal to the preceding ones is below this fraction of its norm.
DEPENDENCE_TOLERANCE = 1e-9

# MacKinnon's (1994) p-value approximation for a regression with a constant is the normal CDF of a polynomial
# in the test statistic. These are the range boundaries and each range's coefficients, lowest power first.
LOWEST_STATISTIC = -18.83
SWITCH_STATISTIC = -1.61
HIGHEST_STATISTIC = 2.74
SMALL_P_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
LARGE_P_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)


def dickey_fuller(values: np.ndarray) -> tuple[int, float] | None:
    """Return the lag order selected by AIC and the t-statistic of the lagged level.

    Return None if a regression is singular or fits perfectly.
    """
    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
    r_factor = _compute_r_factor(values, max_lags)
    if r_factor is None:
        return None
    # The regressions are nested, so one QR factorisation gives the residual sum of squares for every lag order.
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    n_obs = len(values) - 1 - max_lags
    lags = int(np.argmin(n_obs * np.log(rss) + 2 * np.arange(max_lags + 1)))

    r_factor = _compute_r_factor(values, lags)
    if r_factor is None:
        return None
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(
        len(values) - 1 - lags - (lags + 2)
    )
    return lags, float(
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )


def dickey_fuller_p_value(statistic: float) -> float:
    """Return the approximate p-value of the statistic under the null hypothesis of a unit root."""
    if statistic < LOWEST_STATISTIC:
        return 0.0
    if statistic > HIGHEST_STATISTIC:
        return 1.0
    polynomial = (
        SMALL_P_POLYNOMIAL if statistic <= SWITCH_STATISTIC else LARGE_P_POLYNOMIAL
    )
    z = sum(
        coefficient * statistic**power for power, coefficient in enumerate(polynomial)
    )
    return math.erfc(-z / math.sqrt(2)) / 2


def partial_autocorrelation(acf: np.ndarray) -> np.ndarray:
    """Solve the Yule-Walker equations of each order by Durbin-Levinson recursion; ``acf`` starts at lag 1."""
    pacf = np.empty(len(acf))
    coefficients = np.empty(0)
    error_variance = 1.0
    for lag in range(len(acf)):
        pacf[lag] = (acf[lag] - coefficients @ acf[:lag][::-1]) / error_variance
        coefficients = np.append(
            coefficients - pacf[lag] * coefficients[::-1], pacf[lag]
        )
        error_variance *= 1 - pacf[lag] ** 2
    return pacf


def _compute_r_factor(values: np.ndarray, lags: int) -> np.ndarray | None:
    """Return the QR factor R of the unit-norm columns: constant, level, lagged differences, current difference."""
    lagged_diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[
        :, ::-1
    ]
    level = values[lags:-1] - values.mean()
    columns = np.column_stack(
        [np.ones(len(level)), level, lagged_diffs[:, 1:], lagged_diffs[:, 0]]
    )
    norms = np.linalg.norm(columns, axis=0)
    if not np.all(np.isfinite(norms) & (norms > 0)):
        return None
    r_factor = np.linalg.qr(columns / norms, mode="r")
    return (
        r_factor if np.all(np.abs(np.diag(r_factor)) > DEPENDENCE_TOLERANCE) else None
    )
