"""Typing metrics implemented as DataFrame transformations."""

from keycadence.metrics.daily import add_rolling_metrics, daily_metrics
from keycadence.metrics.keys import Scoring, key_metrics, weak_keys

__all__ = [
    "Scoring",
    "add_rolling_metrics",
    "daily_metrics",
    "key_metrics",
    "weak_keys",
]
