"""Allocate weekly practice time across keys to maximize the gain in typing speed.

Historical drills are used to estimate each key's removable latency and the rate of diminishing
returns: m minutes of drilling eliminate the fraction m / (m + h) of that latency, where h is the
half-saturation time. Savings are larger for keys that are more responsive, slower and more
frequent. The optimal plan equalizes the marginal gain across all drilled keys. This is a
water-filling problem, solved with cumulative sums over each user's keys.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    row_number,
    sqrt,
    try_divide,
    when,
)

from keycadence.functions.measures import CHARS_PER_WORD, clip, mean_from_totals
from keycadence.functions.stamps import MINUTE_MS, filter_valid_dates, to_epoch_day
from keycadence.functions.text import filter_valid_keys
from keycadence.operators.joins import salted_join
from keycadence.workspace import stage

# Candidate values of h. Without drill data, the first value and _PRIOR_SHARE are the defaults.
_HALF_SATURATION_MINUTES_GRID = (6.0, 1.5, 3.0, 4.0, 8.0, 12.0, 24.0, 48.0, 96.0)
_PRIOR_SHARE = 0.15
# Weight of the pooled share, in fully saturated drills per key. Stabilizes rarely drilled keys.
_PRIOR_DRILLS = 2
# A miss costs the incorrect keystroke plus a backspace.
_KEYSTROKES_PER_MISS = 2
# Weight of the user's mean cost, in keystrokes per key. Stabilizes rarely typed keys.
_PRIOR_KEYSTROKES = 20


class DrillResponse(NamedTuple):
    """The `removable` share per drilled `key`, the default for other keys, and h in minutes."""

    keys: DataFrame
    usual_share: float
    half_minutes: float


def fit_drill_response(drills: DataFrame) -> DrillResponse:
    """Fit the relative latency reduction from drills by least squares.

    Drills without positive minutes and latencies are ignored. Slowdowns are capped at 100% to
    match the upper bound on reductions.
    """
    reduction = greatest(1 - col("after_ms") / col("before_ms"), lit(-1.0))
    saturation = col("drill_minutes") / (col("drill_minutes") + col("half"))
    key_sums = stage(
        filter_valid_keys(drills)
        .filter("drill_minutes > 0 AND before_ms > 0 AND after_ms > 0")
        .withColumn("half", explode(lit(list(_HALF_SATURATION_MINUTES_GRID))))
        .groupBy("half", "key")
        .agg(
            F.sum(saturation * reduction).alias("saved"),
            F.sum(saturation * saturation).alias("weight"),
        )
    )
    pooled_share = (F.sum("saved") + _PRIOR_DRILLS * _PRIOR_SHARE) / (
        F.sum("weight") + _PRIOR_DRILLS
    )
    fits = key_sums.groupBy("half").agg(
        pooled_share, expr("sum(saved * saved / weight) AS explained")
    )
    best_fit = fits.orderBy(desc("explained"), "half").first()
    half_minutes, default_share, *_ = best_fit or (
        _HALF_SATURATION_MINUTES_GRID[0],
        _PRIOR_SHARE,
    )
    smoothed_share = (col("saved") + _PRIOR_DRILLS * default_share) / (
        col("weight") + _PRIOR_DRILLS
    )
    key_shares = key_sums.filter(col("half") == half_minutes).select(
        "key", smoothed_share.alias("removable")
    )
    return DrillResponse(key_shares, default_share, half_minutes)


def _weekly_practice_budgets(lessons: DataFrame, lookback_weeks: int) -> DataFrame:
    """Return each user's mean weekly practice time over the weeks ending at their last lesson."""
    lessons_by_day = filter_valid_dates(lessons.filter("time_ms > 0")).groupBy(
        "user_id", to_epoch_day().alias("day")
    )
    age_days = F.max("day").over(Window.partitionBy("user_id")) - col("day")
    return (
        lessons_by_day.agg(F.sum(col("time_ms").cast("double")).alias("time_ms"))
        .withColumn("age", age_days)
        .filter(col("age") < 7 * lookback_weeks)
        .groupBy("user_id")
        .agg((F.sum("time_ms") / lookback_weeks).alias("budget_ms"))
    )


def _compute_key_costs(keystats: DataFrame) -> DataFrame:
    """Compute the time per correct keystroke and the relative `frequency` for each user and key.

    All rows with a valid key are included. Latency is a geometric mean to limit the effect of
    pauses, and falls back to the user's mean for keys without latency data. Keys with no hits are
    dropped because their frequency, and therefore their potential gain, is zero.
    """
    hits, misses = (greatest(name, lit(0.0)) for name in ("hit_count", "miss_count"))
    keystrokes = hits + _KEYSTROKES_PER_MISS * misses
    log_latency = log(when(col("time_to_type_ms") > 0, col("time_to_type_ms")))
    user_window = Window.partitionBy("user_id")
    user_log_latency = try_divide(
        F.sum("log_sum").over(user_window), F.sum("log_count").over(user_window)
    )
    total_hits = F.sum("hits").over(user_window)
    mean_cost = F.sum("spent_ms").over(user_window) / total_hits
    stroke_ms = (col("spent_ms") + _PRIOR_KEYSTROKES * mean_cost) / (
        col("hits") + _PRIOR_KEYSTROKES
    )
    return (
        filter_valid_keys(keystats)
        .groupBy("user_id", "key")
        .agg(
            F.sum(hits).alias("hits"),
            F.sum(keystrokes).alias("strokes"),
            F.sum(keystrokes * log_latency).alias("log_sum"),
            F.sum(when(log_latency.isNotNull(), keystrokes)).alias("log_count"),
        )
        .withColumn(
            "spent_ms",
            col("strokes") * exp(coalesce(mean_from_totals("log"), user_log_latency)),
        )
        .filter("hits > 0 AND spent_ms > 0")
        .withColumns({"stroke_ms": stroke_ms, "frequency": col("hits") / total_hits})
    )


def allocate_drill_time(key_costs: DataFrame, half_ms: float) -> DataFrame:
    """Add each key's allocated `drill_ms` and its expected `saved_ms` per typed character.

    Requires the user's `budget_ms` and each key's `potential_ms`, the saving from unlimited
    drilling. Drilling for `half_ms` achieves half of that saving.
    """
    user_window = Window.partitionBy("user_id")
    cumulative_window = user_window.orderBy(desc("potential_ms"), "key")
    weight = sqrt("potential_ms")
    adjusted_budget = col("budget_ms") + half_ms * count("*").over(cumulative_window)
    return (
        key_costs.withColumn(
            "level", try_divide(adjusted_budget, F.sum(weight).over(cumulative_window))
        )
        .withColumn(
            "drill_ms",
            greatest(weight * F.min("level").over(user_window) - half_ms, lit(0)),
        )
        .withColumn(
            "saved_ms", expr(f"potential_ms * drill_ms / (drill_ms + {half_ms})")
        )
        .drop("level")
    )


def build_practice_plan(
    lessons: DataFrame,
    keystats: DataFrame,
    drills: DataFrame,
    min_minutes: float = 10,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Return the keys each user should drill next week, with durations and expected WPM gains.

    The budget is the user's mean weekly practice time over their last `lookback_weeks`, and at
    least `min_minutes`. If `drills` is empty, all keys are assumed to respond equally.
    """
    response = fit_drill_response(drills)
    removable_share = clip(coalesce("removable", lit(response.usual_share)))
    potential_ms = col("frequency") * col("stroke_ms") * removable_share
    budget_ms = greatest("budget_ms", lit(min_minutes * MINUTE_MS))
    key_costs = (
        salted_join(
            stage(_compute_key_costs(keystats)),
            response.keys,
            ["key"],
            "user_id",
            "left",
        )
        .join(_weekly_practice_budgets(lessons, lookback_weeks), "user_id", "left")
        .withColumns({"potential_ms": potential_ms, "budget_ms": budget_ms})
    )
    user_window = Window.partitionBy("user_id")
    char_ms = F.sum(col("frequency") * col("stroke_ms")).over(user_window)
    projected_char_ms = char_ms - F.sum("saved_ms").over(user_window)
    wpm_gain = (
        col("saved_ms") * (MINUTE_MS / CHARS_PER_WORD) / (char_ms * projected_char_ms)
    )
    allocations = allocate_drill_time(key_costs, response.half_minutes * MINUTE_MS)
    planned_drills = allocations.withColumn("expected_wpm_gain", wpm_gain).filter(
        "drill_ms > 0"
    )
    priority = row_number().over(user_window.orderBy(desc("expected_wpm_gain"), "key"))
    return planned_drills.select(
        "user_id",
        priority.cast("bigint").alias("priority"),
        "key",
        (col("drill_ms") / MINUTE_MS).alias("minutes"),
        expr("drill_ms / budget_ms").alias("share_of_week"),
        "stroke_ms",
        "expected_wpm_gain",
    )
