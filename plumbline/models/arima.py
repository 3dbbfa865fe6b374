"""Seasonal ARIMA for a single series, fitted by conditional least squares (Box and Jenkins, 1970)."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

MAX_STEPS = 100
RELATIVE_TOLERANCE = 1e-5


class _LagPolynomial(NamedTuple):
    """The lag polynomial ``1 + c1 * B**stride + c2 * B**(2 * stride) + ...`` of one AR or MA component."""

    name: str
    is_autoregressive: bool
    stride: int
    polynomial: np.ndarray


@dataclass(frozen=True)
class Arima:
    """Multiplicative seasonal ARIMA with ``order`` (p, d, q), ``seasonal`` order (P, D, Q) and no constant.

    If ``stable`` is set, the fit is constrained to be stationary and invertible.
    """

    order: tuple[int, int, int]
    seasonal: tuple[int, int, int] = (0, 0, 0)
    period: int = 7
    stable: bool = True

    @classmethod
    def of(cls, spec: str, *, stable: bool = True) -> Arima:
        """Parse a model specification of the form ``(p,d,q)`` or ``(p,d,q)(P,D,Q)period``."""
        order_pattern = r"\((\d+),(\d+),(\d+)\)"
        match = re.fullmatch(
            rf"{order_pattern}(?:{order_pattern}([1-9]\d*))?", spec.replace(" ", "")
        )
        if not match:
            raise ValueError(
                f"{spec!r} is not written like (2,1,2) or (1,1,1)(1,1,1)7."
            )
        numbers = tuple(map(int, match.groups("0")))
        return cls(numbers[:3], numbers[3:6], numbers[6], stable)

    def forecast(
        self, history: np.ndarray, horizon: int
    ) -> tuple[dict[str, float], np.ndarray]:
        """Fit the model to ``history`` and return the named parameters and the next ``horizon`` values."""
        strides = [1] * self.order[1] + [self.period] * self.seasonal[1]
        differencing = _multiply_polynomials(
            [_expand_by_stride(np.array([1.0, -1.0]), stride) for stride in strides]
        )
        factors, residuals = self._fit(np.convolve(history, differencing, "valid"))

        ar_poly = _multiply_polynomials(
            [
                differencing,
                *(
                    _expand_by_stride(f.polynomial, f.stride)
                    for f in factors
                    if f.is_autoregressive
                ),
            ]
        )
        ma_poly = _multiply_polynomials(
            [
                _expand_by_stride(f.polynomial, f.stride)
                for f in factors
                if not f.is_autoregressive
            ]
        )
        ma_terms = np.convolve(np.append(residuals, np.zeros(horizon)), ma_poly)[
            len(residuals) :
        ]
        series = np.append(history, ma_terms[:horizon])
        for t in range(len(history), len(series)):
            series[t] -= ar_poly[:0:-1] @ series[t + 1 - len(ar_poly) : t]

        parameters = {
            f"{factor.name}{power}": float(
                -value if factor.is_autoregressive else value
            )
            for factor in factors
            for power, value in enumerate(factor.polynomial[1:], 1)
        }
        return (
            parameters | {"sigma2": float(np.mean(residuals**2))},
            series[len(history) :],
        )

    def _factors(self, coefficients: np.ndarray) -> list[_LagPolynomial]:
        components = [
            ("ar", True, 1, self.order[0]),
            ("ma", False, 1, self.order[2]),
            ("seasonal_ar", True, self.period, self.seasonal[0]),
            ("seasonal_ma", False, self.period, self.seasonal[2]),
        ]
        ends = np.cumsum([count for *_, count in components])
        return [
            _LagPolynomial(*component, np.append(1.0, coefficients[end - count : end]))
            for (*component, count), end in zip(components, ends)
            if count
        ]

    def _fit(self, differenced: np.ndarray) -> tuple[list[_LagPolynomial], np.ndarray]:
        """Minimise the residual sum of squares with damped Gauss-Newton steps, starting from a white noise model."""
        coefficients = np.zeros(
            self.order[0] + self.order[2] + self.seasonal[0] + self.seasonal[2]
        )
        factors = self._factors(coefficients)
        residuals = differenced
        damping = 1e-2
        if not factors or not differenced.any():
            return factors, residuals
        jacobian = _compute_jacobian(factors, residuals)
        for _ in range(MAX_STEPS):
            loss = residuals @ residuals
            damped_hessian = jacobian @ jacobian.T + damping * loss * np.eye(
                len(coefficients)
            )
            trial = coefficients - np.linalg.solve(damped_hessian, jacobian @ residuals)
            trial_factors = self._factors(trial)
            is_feasible = not self.stable or all(
                _is_stable(factor.polynomial.tolist()) for factor in trial_factors
            )
            trial_residuals = (
                _compute_residuals(trial_factors, differenced)
                if is_feasible
                else residuals
            )
            improvement = loss - trial_residuals @ trial_residuals
            if improvement > 0:
                coefficients = trial
                factors = trial_factors
                residuals = trial_residuals
                damping = damping / 3
                if improvement < RELATIVE_TOLERANCE * loss:
                    break
                jacobian = _compute_jacobian(factors, residuals)
            elif (damping := damping * 5) > 1e8:
                break
        return factors, residuals


def _is_stable(polynomial: list[float]) -> bool:
    """Check that all roots lie outside the unit circle using the Schur-Cohn test."""
    while len(polynomial) > 1:
        reflection = polynomial[-1] / polynomial[0]
        if not abs(reflection) < 1:
            return False
        polynomial = [
            a - reflection * b for a, b in zip(polynomial[:-1], reversed(polynomial))
        ]
    return True


def _compute_residuals(factors: list[_LagPolynomial], series: np.ndarray) -> np.ndarray:
    for factor in factors:
        apply_filter = _multiply if factor.is_autoregressive else _divide
        series = apply_filter(series, factor.polynomial, factor.stride)
    return series


def _compute_jacobian(
    factors: list[_LagPolynomial], residuals: np.ndarray
) -> np.ndarray:
    """Differentiate the residuals with respect to each coefficient by dividing by its factor and lagging."""
    rows = []
    for factor in factors:
        quotient = _divide(
            residuals if factor.is_autoregressive else -residuals,
            factor.polynomial,
            factor.stride,
        )
        rows += [
            _lag(quotient, power * factor.stride)
            for power in range(1, len(factor.polynomial))
        ]
    return np.array(rows)


def _lag(values: np.ndarray, steps: int) -> np.ndarray:
    return np.concatenate([np.zeros(steps), values])[: len(values)]


def _multiply(values: np.ndarray, polynomial: np.ndarray, stride: int) -> np.ndarray:
    result = values.copy()
    for power, coefficient in enumerate(polynomial[1:], 1):
        result[power * stride :] += coefficient * values[: -power * stride]
    return result


def _divide(values: np.ndarray, polynomial: np.ndarray, stride: int) -> np.ndarray:
    """Invert :func:`_multiply` without looping over time steps.

    ``p(B) * p(-B)`` has only even powers, so each multiplication by ``p(-B)``
    doubles the stride of the remaining divisor, until it reaches the length of the series.
    """
    signs = (-1.0) ** np.arange(len(polynomial))
    while stride < len(values):
        values = _multiply(values, polynomial * signs, stride)
        polynomial = np.convolve(polynomial, polynomial * signs)[::2]
        stride = 2 * stride
    return values


def _expand_by_stride(polynomial: np.ndarray, stride: int) -> np.ndarray:
    expanded = np.zeros((len(polynomial) - 1) * stride + 1)
    expanded[::stride] = polynomial
    return expanded


def _multiply_polynomials(polynomials: list[np.ndarray]) -> np.ndarray:
    return reduce(np.convolve, polynomials, np.ones(1))
