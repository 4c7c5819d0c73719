"""Test estimates against exact values, model fits against NumPy, and forecasts against actuals."""

from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit
from pytest import approx

from keycadence import schemas
from keycadence.metrics import population, progress
from keycadence.models import lapses, practice, speed
from keycadence.queries import lessons as lesson_queries
from keycadence.queries.sql import statement
from tests.support import make_df, run_sql, format_stamp, values


def run_reference_query(folder: str, query_name: str) -> pd.DataFrame:
    return run_sql(folder, statement(query_name)).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(params=["awkward", "large"])
def folder(request) -> str:
    return request.getfixturevalue(request.param).folder


@pytest.fixture(scope="module")
def profiles(large) -> pd.DataFrame:
    levels = run_reference_query(large.folder, "letter_levels").pivot(
        index="user_id", columns="letter", values="level"
    )
    levels = levels[levels.count(axis=1) >= 20]
    return levels.sub(levels.mean(axis=1), axis=0).fillna(0)


def test_approx_active_typists_is_within_five_percent(spark, folder):
    expected = (
        run_reference_query(folder, "exact_active_typists")
        .set_index("date")
        .sort_index()
    )
    estimates_df = lesson_queries.approx_active_typists(spark, folder)
    actual = to_pandas(estimates_df).set_index("date").sort_index()
    assert actual.lessons.equals(expected.lessons)
    assert ((actual - expected).abs() <= np.maximum(0.05 * expected, 1)).all(axis=None)
    assert (actual >= 1).all(axis=None)


def test_stored_sketches_estimate_distinct_typists_for_any_date_range(spark, tmp_path):
    rows = [
        (1, 1, "2024-01-01"),
        (2, 1, "2024-03-01"),
        (3, 2, "2024-03-01"),
        (4, 3, "2024-09-09"),
        (5, 4, ""),
    ]
    population.store_typist_sketches(
        make_df(spark, schemas.LESSONS_RAW, rows), str(tmp_path)
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/typist_sketches")
    assert (
        population.estimate_distinct_typists(sketches_df, "2024-01-01", "2024-03-01")
        == 2
    )
    assert (
        population.estimate_distinct_typists(sketches_df, "2025-01-01", "2025-12-31")
        == 0
    )


def test_speed_percentile_rank_is_within_one_percent_and_monotonic(spark, folder):
    expected = run_reference_query(folder, "exact_speed_standing")
    actual = to_pandas(lesson_queries.approx_speed_standing(spark, folder))
    joined = actual.merge(expected, on=["id", "peers"]).sort_values("wpm")
    assert len(joined) == len(actual) == len(expected)
    assert joined.standing.between(
        joined.slower - 0.01, joined.slower_or_equal + 0.01
    ).all()
    for _, group in joined.groupby("text_type", dropna=False):
        assert group.standing.is_monotonic_increasing
        assert (group.groupby("wpm").standing.nunique() == 1).all()


def make_daily_lessons(user_id: int, speeds: list[float | None]) -> list[dict]:
    days = (datetime(2024, 1, 1) + timedelta(days=2 * n) for n in range(len(speeds)))
    return [
        {"id": 0, "user_id": user_id, "time_stamp": format_stamp(day), "speed": s}
        for day, s in zip(days, speeds)
    ]


def test_phases_use_daily_median_speed(spark):
    speeds = [200.0] * 6 + [400.0] * 5
    rows = make_daily_lessons(1, speeds) * 2 + make_daily_lessons(1, [9e4, None, -1.0])
    rows += make_daily_lessons(2, speeds[2:])
    rows.append({"user_id": 1, "time_stamp": "2024-02-30", "speed": 1.0})
    phases_df = progress.progress_phases(make_df(spark, schemas.LESSONS_RAW, rows))
    assert values(phases_df, *phases_df.columns) == [
        (1, 1, "2024-01-01", "2024-01-11", 6, approx(40)),
        (1, 2, "2024-01-13", "2024-01-21", 5, approx(80)),
        (2, 1, "2024-01-01", "2024-01-17", 9, approx(40 * 2 ** (5 / 9))),
    ]


def find_optimal_phase_boundaries(levels: np.ndarray) -> list[int]:
    """Return optimal phase end indices by forward dynamic programming, recomputing each variance."""
    best_by_end = {0: (0.0, [])}
    for end in range(min(5, len(levels)), len(levels) + 1):
        candidates = (
            (cost + levels[start:end].var() * (end - start) + 0.05, [*boundaries, end])
            for start, (cost, boundaries) in best_by_end.items()
            if start == 0 or end - start >= 5
        )
        best_by_end[end] = min(
            candidates, key=lambda split: (round(split[0], 9), len(split[1]), split[1])
        )
    return best_by_end[len(levels)][1]


def test_phases_match_minimum_cost_segmentation(spark, folder):
    expected = []
    for user_id, user_days in (
        run_reference_query(folder, "daily_speed_levels")
        .sort_values("date")
        .groupby("user_id")
    ):
        dates = user_days.date.tolist()
        levels = user_days.level.to_numpy()
        for phase_number, (start, end) in enumerate(
            pairwise([0, *find_optimal_phase_boundaries(levels)]), 1
        ):
            level = approx(np.exp(levels[start:end].mean()))
            expected.append(
                (
                    user_id,
                    phase_number,
                    dates[start],
                    dates[end - 1],
                    end - start,
                    level,
                )
            )
    phases_df = lesson_queries.progress_phases(spark, folder)
    assert values(phases_df, *phases_df.columns) == expected


def mean_absolute_log_error(predictions: pd.DataFrame, column: str) -> float:
    return np.abs(np.log(predictions[column] / predictions.actual_latency)).mean()


def test_wpm_forecast_trains_on_short_history(spark):
    improving_df = make_df(
        spark,
        schemas.LESSONS_RAW,
        make_daily_lessons(1, [100 * 1.03**n for n in range(15)]),
    )
    last_week_median = 20 * 1.03**10
    (trained_wpm,) = values(
        speed.forecast_wpm(improving_df, "2024-01-29").predictions, "predicted_wpm"
    )
    untrained_wpms = values(
        speed.forecast_wpm(improving_df, "2020-01-01").predictions, "predicted_wpm"
    )
    assert trained_wpm > 1.05 * last_week_median and untrained_wpms[-1] == approx(
        last_week_median
    )


def test_lapse_model_trains_on_few_examples_of_any_age(spark):
    def predict_lapse_probability(*history: dict) -> float:
        recent_lesson = {"user_id": 9, "time_stamp": "2026-08-25"}
        lessons_df = make_df(spark, schemas.LESSONS_RAW, [recent_lesson, *history])
        return (
            lapses.predict_lapses(lessons_df, "2026-09-01")
            .predictions.first()
            .lapse_probability
        )

    assert predict_lapse_probability() == approx(7 / (7 + 28), abs=0.03)
    assert (
        predict_lapse_probability(
            *make_daily_lessons(1, [200.0]), *make_daily_lessons(2, [200.0])
        )
        > 0.7
    )


def test_practice_plan_includes_long_key_names_and_very_slow_keys(spark):
    rows = [
        (0, 1, None, None, key, 50, 0, latency_ms)
        for key, latency_ms in (("a", 2000), ("Space", 8000))
    ]
    rows.append((0, 1, None, None, "b", 50, 20, None))
    keystats_df = make_df(spark, schemas.KEYSTATS_RAW, rows)
    lessons_df, drills_df = (
        make_df(spark, schema, [])
        for schema in (schemas.LESSONS_RAW, schemas.KEY_DRILLS)
    )
    plan_df = practice.build_practice_plan(
        lessons_df, keystats_df, drills_df, min_minutes=60
    )
    stroke_ms_by_key = dict(values(plan_df, "key", "stroke_ms"))
    assert (
        stroke_ms_by_key["Space"] > 1.5 * stroke_ms_by_key["a"]
        and "b" in stroke_ms_by_key
    )


def test_drill_allocation_maximizes_time_saved(spark):
    rng = np.random.default_rng(3)
    potential_ms = rng.uniform(100, 500, 8) * rng.dirichlet([1] * 8)
    schema = {"user_id": "bigint", "key": "string", "potential_ms": "double"}
    costs_df = make_df(
        spark, schema, [(1, *pair) for pair in zip("abcdefgh", potential_ms)]
    )
    plan = to_pandas(
        practice.allocate_drill_time(
            costs_df.withColumn("budget_ms", lit(6e5)), half_ms=2e5
        )
    )
    allocation = plan.sort_values("key").drill_ms.to_numpy()
    assert allocation.sum() == approx(6e5) and allocation.min() == 0

    def compute_saved_ms(drill_ms: np.ndarray) -> np.ndarray:
        return (potential_ms * drill_ms / (drill_ms + 2e5)).sum(axis=-1)

    assert plan.saved_ms.sum() == approx(compute_saved_ms(allocation))
    assert compute_saved_ms(
        0.99 * allocation + 6e3 * rng.dirichlet([0.3] * 8, 5000)
    ).max() <= compute_saved_ms(allocation)


def test_drill_response_beats_median_baseline_on_holdout(large):
    drills_df = large.drills()
    is_train = col("started_at").cast("string") < "2024-10"
    response = practice.fit_drill_response(drills_df.where(is_train))
    holdout = to_pandas(
        drills_df.where(~is_train).join(response.keys, expr("key_char = key"))
    )
    holdout = holdout.query("drill_minutes > 0 and before_ms > 0 and after_ms > 0")
    actual_gain = (1 - holdout.after_ms / holdout.before_ms).clip(lower=-1)
    predicted_gain = (
        holdout.removable
        * holdout.drill_minutes
        / (holdout.drill_minutes + response.half_minutes)
    )
    assert (actual_gain - predicted_gain).abs().mean() < 0.8 * (
        actual_gain - actual_gain.median()
    ).abs().mean()
