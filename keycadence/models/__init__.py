"""Fitted models: learning curves, key difficulty, typing styles, forecasts and practice plans."""
