"""Test daily and key metrics against hand-calculated expected values."""

from datetime import date, timedelta

import pytest
from pytest import approx

from keycadence import (
    Scoring,
    add_rolling_metrics,
    daily_metrics,
    key_metrics,
    schemas,
    weak_keys,
)
from keycadence.metrics.habits import session_fatigue
from keycadence.sources.exports import explode_key_rows, explode_lessons, parse_exports
from tests import sample
from tests.awkward import HOT_USER_ID
from tests.support import (
    NOW,
    assert_same_rows,
    make_df,
    format_stamp,
    make_export_files,
    values,
)


@pytest.fixture(scope="module")
def lessons(spark):
    return explode_lessons(parse_exports(make_export_files(spark, (1, sample.LESSONS))))


def columns(df, sort_column: str) -> dict[str, list]:
    return df.orderBy(sort_column).toArrow().to_pydict()


def keystats(spark, *rows: tuple):
    """Build one user's key rows from (key, hits, misses, latency) tuples."""
    return make_df(
        spark, schemas.KEY_ROW, [(sample.STAMPS[0], None, *row) for row in rows]
    )


def test_daily_metrics_on_sample_data(lessons):
    result = columns(daily_metrics(lessons, explode_key_rows(lessons)), "date")
    assert result["date"] == ["2025-01-01", "2025-01-02", "2025-02-15"]
    assert result["num_lessons"] == [2, 1, 1]
    assert result["total_chars"] == [400, 0, 200]
    assert result["total_errors"] == [8, 0, 0]
    assert result["avg_wpm"] == [50, 0, 80]
    assert result["total_keystrokes"] == [451, 0, 154]
    assert result["avg_latency"] == [136, None, 75]
    assert result["ttfe"] == [50, None, None]
    assert result["error_rate"] == [0.02, None, 0]
    assert result["avg_accuracy"] == [0.98, None, 1]
    assert (
        result["rolling_7d_wpm"]
        == result["rolling_30d_wpm"]
        == approx([50, 25, 130 / 3])
    )
    assert (
        result["rolling_7d_error_rate"]
        == result["rolling_30d_error_rate"]
        == [0.02, 0.02, 0.01]
    )
    assert result["rolling_7d_latency"] == [136, 136, 105.5]


def test_key_metrics_on_sample_data(lessons):
    result = columns(key_metrics(explode_key_rows(lessons)), "key")
    assert result["key"] == [" ", '"', "a", "b", "€"]
    assert result["attempts"] == [200, 0, 200, 199, 1]
    assert result["errors"] == [0, 0, 12, 10, 1]
    assert result["avg_latency"] == [80, None, 150, 200, 0]
    assert result["last_timestamp"] == [
        sample.STAMPS[index] for index in (0, 3, 1, 3, 1)
    ]
    assert result["ttke"] == [None, None, 100, 300, 0]
    assert result["miss_rate"] == [0, 0, 0.06, 10 / 199, 1]
    assert result["weak_score"] == approx(
        [0.126316, 0.281579, 0.272842, 0.430151, 0.7], abs=1e-6
    )


def test_reports_are_sorted_by_date_and_key(awkward):
    daily_rows = daily_metrics(*awkward.raw(), by=()).select("date", "day").collect()
    assert daily_rows == sorted(
        daily_rows, key=lambda row: (row.date is None, row.day is None, row.day)
    )
    key_rows = key_metrics(awkward.keystats(), by=()).select("key").collect()
    assert key_rows == sorted(key_rows)


def test_weak_keys_filters_by_min_attempts_without_rescoring(lessons):
    key_df = key_metrics(explode_key_rows(lessons))
    assert columns(weak_keys(key_df), "weak_rank")["key"] == ["a", " "]
    lenient_result = columns(weak_keys(key_df, min_attempts=1, top_n=2), "weak_rank")
    assert (lenient_result["key"], lenient_result["weak_score"][0]) == (["€", "b"], 0.7)
    assert weak_keys(key_df, min_attempts=201).isEmpty()
    assert weak_keys(key_df.drop("weak_score")).isEmpty()


def test_day_with_only_key_rows_has_no_lesson_metrics(lessons):
    day = (
        daily_metrics(lessons.limit(0), explode_key_rows(lessons))
        .orderBy("date")
        .first()
    )
    assert (day.num_lessons, day.avg_wpm, day.total_chars, day.error_rate) == (
        None,
        None,
        0,
        None,
    )
    assert day.total_keystrokes == 451


def test_rolling_means_use_row_windows_and_sort_invalid_dates_last(spark):
    dates = [str(date(2024, 1, 1) + timedelta(days=3 * n)) for n in range(35)] + [
        "2024-02-30"
    ]
    schema = {
        "date": "string",
        "avg_wpm": "double",
        "error_rate": "double",
        "avg_latency": "double",
    }
    daily_df = make_df(
        spark,
        schema,
        [(day, n, None if n else 0.5, None) for n, day in enumerate(dates)],
    )
    result = columns(add_rolling_metrics(daily_df, by=()), "avg_wpm")
    assert result["rolling_7d_wpm"][-2:] == [31, 32]
    assert result["rolling_30d_wpm"][-2:] == [19.5, 20.5]
    assert result["rolling_7d_error_rate"] == [0.5] * 7 + [None] * 29
    assert len(add_rolling_metrics(daily_df.limit(0), by=()).columns) == len(schema) + 5


@pytest.mark.parametrize(
    ("rows", "scores"),
    [
        ([("a", 200, 0, 0), ("b", 100, 100, 0)], [0, 0.3]),
        ([("a", 200, 0, None), ("b", 1, 1, None)], [None, None]),
        ([("a", 200, 0, 50), ("a", None, 400, 50)], [approx(0.9)]),
        ([("a", None, None, 50), ("", 1, 1, 1), (None, 1, 1, 1)], [0.4]),
    ],
    ids=[
        "zero latencies",
        "no latencies",
        "more misses than attempts",
        "no attempts, no key",
    ],
)
def test_weak_score_edge_cases(spark, rows, scores):
    assert (
        columns(key_metrics(keystats(spark, *rows), by=()), "key")["weak_score"]
        == scores
    )


def test_score_ties_are_broken_by_code_point(spark):
    keys = ["😀", "\N{FULLWIDTH COMMA}", "a", "B"]
    scored_df = key_metrics(
        keystats(spark, *((key, 200, 0, 90) for key in keys)), by=()
    )
    assert (
        columns(weak_keys(scored_df, by=(), top_n=3), "weak_rank")["key"]
        == sorted(keys)[:3]
    )


def test_scoring_is_configurable(spark):
    keystats_df = keystats(spark, ("a", 9, 1, 100), ("b", 4, 0, 300))
    scoring = Scoring(0.5, 0.25, 0.25, latency_percentile=0.5, rare_below=5)
    assert values(key_metrics(keystats_df, (), scoring), "weak_score") == approx(
        [0.175, 0.5]
    )


def test_single_user_metrics_match_grouped_metrics(awkward):
    def filter_to_user(df):
        return df.filter(f"user_id = {HOT_USER_ID}").drop("user_id")

    lessons_df, keystats_df = awkward.raw()
    assert_same_rows(
        daily_metrics(filter_to_user(lessons_df), filter_to_user(keystats_df), by=()),
        filter_to_user(daily_metrics(lessons_df, keystats_df)),
    )
    assert_same_rows(
        key_metrics(filter_to_user(keystats_df), by=()),
        filter_to_user(key_metrics(keystats_df)),
    )


def test_session_fatigue_groups_later_positions_into_last_bucket(spark):
    minutes = [0, 5, 31, 32, 33, 34, 61, 200]
    rows = [
        (
            -n,
            1,
            format_stamp(NOW + timedelta(minutes=minute)),
            None,
            None,
            10,
            None,
            n,
            100.0 * n,
        )
        for n, minute in enumerate(minutes, 1)
    ]
    fatigue_df = session_fatigue(
        make_df(spark, schemas.LESSONS_RAW, rows), last_position=4
    )
    assert columns(fatigue_df, "position") == {
        "position": [1, 2, 3, 4],
        "lessons": [1, 1, 1, 4],
        "relative_speed": approx([1 / 4, 2 / 4, 3 / 4, 5.5 / 4]),
        "error_rate": approx([0.1, 0.2, 0.3, 0.55]),
    }
