"""Typing-practice analytics on PySpark: import lessons, measure progress and identify weak keys."""

from keycadence.metrics import (
    Scoring,
    add_rolling_metrics,
    daily_metrics,
    key_metrics,
    weak_keys,
)
from keycadence.sources.store import Store

__all__ = [
    "Scoring",
    "Store",
    "add_rolling_metrics",
    "daily_metrics",
    "key_metrics",
    "weak_keys",
]
