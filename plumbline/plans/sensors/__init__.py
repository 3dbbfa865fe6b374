"""Pump fleet sensor readings: cleaning, feature engineering and failure alerts."""

__all__ = []
