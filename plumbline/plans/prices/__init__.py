"""Daily price bars: validation, indicators and next-day forecasts."""

from plumbline.plans.prices.bars import (
    load_ticker,
    price_autocorrelation,
    price_indicators,
    price_integrity_checks,
    price_return_histogram,
    price_return_moments,
)
from plumbline.plans.prices.forecasts import (
    price_baseline_gate,
    price_forecast_job,
    price_training_sequences,
)

__all__ = [
    "load_ticker",
    "price_autocorrelation",
    "price_baseline_gate",
    "price_forecast_job",
    "price_indicators",
    "price_integrity_checks",
    "price_return_histogram",
    "price_return_moments",
    "price_training_sequences",
]
