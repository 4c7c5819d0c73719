"""Forecast each user's miss rate per key, with smoothing for rarely typed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from keycadence.functions.measures import clip, exact_sum, try_cast_bigint
from keycadence.functions.stamps import filter_valid_dates
from keycadence.functions.text import filter_valid_keys
from keycadence.models.evaluation import BacktestResult, evaluate_backtest
from keycadence.operators.joins import salted_join
from keycadence.workspace import stage

# Candidate prior strengths, in pseudo-misses. The first is the default without validation data.
_PRIOR_STRENGTH_GRID = (6.0, 1.0, 2.0, 4.0, 10.0, 16.0, 32.0)
_TYPIST_PRIOR_STRENGTH = 5.0
_VALIDATION_DAYS = 60


def _with_expected_rate(user_key_stats: DataFrame, period: str) -> DataFrame:
    """Add each key's `pooled_rate` for the period and the user-adjusted `expected` rate."""
    attempts = col(f"{period}_attempts")
    misses = col(f"{period}_misses")
    attempted = user_key_stats.filter(attempts > 0)
    pooled_rates = attempted.groupBy("key").agg(
        (F.sum(misses) / F.sum(attempts)).alias("pooled_rate")
    )
    user_window = Window.partitionBy("user_id")
    actual_misses = F.sum(misses).over(user_window)
    expected_misses = F.sum(col("pooled_rate") * attempts).over(user_window)
    expected_rate = (
        col("pooled_rate")
        * (actual_misses + _TYPIST_PRIOR_STRENGTH)
        / (expected_misses + _TYPIST_PRIOR_STRENGTH)
    )
    return salted_join(attempted, pooled_rates, ["key"], "user_id", "left").withColumn(
        "expected", expected_rate
    )


def _posterior_miss_rate(period: str, prior_strength: float) -> Column:
    actual_misses = col(f"{period}_misses")
    expected_misses = col("expected") * col(f"{period}_attempts")
    return clip(
        col("expected")
        * (actual_misses + prior_strength)
        / (expected_misses + prior_strength)
    )


def _weighted_mse(predicted_rate: Column, period: str) -> Column:
    attempts = col(f"{period}_attempts")
    error = predicted_rate - col(f"{period}_rate")
    return try_divide(F.sum(error * error * attempts), F.sum(attempts))


def _tune_prior_strength(user_key_stats: DataFrame) -> float:
    """Return the prior strength that best predicts the `late` period from the `early` period."""
    mse_exprs = (
        _weighted_mse(_posterior_miss_rate("early", strength), "late")
        for strength in _PRIOR_STRENGTH_GRID
    )
    errors = _with_expected_rate(user_key_stats, "early").agg(*mse_exprs).first()
    return (
        _PRIOR_STRENGTH_GRID[0]
        if errors[0] is None
        else _PRIOR_STRENGTH_GRID[errors.index(min(errors))]
    )


def forecast_miss_rates(keystats: DataFrame, cutoff: str) -> BacktestResult:
    """Predict each user's miss rate per key from `cutoff` onward, using only earlier rows.

    A gamma-Poisson model shrinks each user-key rate toward a prior based on the key's pooled rate
    and the user's overall accuracy. Fewer attempts result in stronger shrinkage. The baselines are
    the historical user-key rate and the key's pooled rate.
    """
    date = col("date")
    validation_start = date_sub(lit(cutoff).cast("date"), _VALIDATION_DAYS).cast(
        "string"
    )
    period_filters = {
        "early": date < validation_start,
        "late": (date >= validation_start) & (date < cutoff),
        "past": date < cutoff,
        "future": date >= cutoff,
    }
    misses = col("miss_count")
    total_exprs = (
        zeroifnull(exact_sum(when(in_period, misses), *extra_cols)).alias(
            f"{period}_{metric}"
        )
        for period, in_period in period_filters.items()
        for metric, extra_cols in (("attempts", ["hit_count"]), ("misses", []))
    )
    valid_keystats = filter_valid_dates(
        filter_valid_keys(keystats).filter("hit_count >= 0 AND miss_count >= 0")
    )
    rate_cols = {
        f"{period}_rate": try_divide(f"{period}_misses", f"{period}_attempts")
        for period in period_filters
    }
    exact_totals = stage(valid_keystats.groupBy("user_id", "key").agg(*total_exprs))
    output_counts = struct(
        *(
            try_cast_bigint(name).alias(name)
            for name in ("past_attempts", "future_attempts")
        )
    )
    double_cols = {name: col(name).cast("double") for name in exact_totals.columns[2:]}
    user_key_stats = exact_totals.withColumns(
        {"shown": output_counts, **double_cols}
    ).withColumns(rate_cols)
    predictions = (
        _with_expected_rate(user_key_stats, "past")
        .filter("future_attempts > 0")
        .select(
            "user_id",
            "key",
            "shown.*",
            "past_rate",
            "pooled_rate",
            "future_rate",
            _posterior_miss_rate("past", _tune_prior_strength(user_key_stats)).alias(
                "predicted_rate"
            ),
        )
    )
    return evaluate_backtest(
        predictions,
        "weighted squared error of the miss rate forecast",
        model=_weighted_mse(col("predicted_rate"), "future"),
        past_rate=_weighted_mse(col("past_rate"), "future"),
        pooled_rate=_weighted_mse(col("pooled_rate"), "future"),
    )
