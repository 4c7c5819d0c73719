"""Test the analytical queries and their invariants on cases small enough to verify by hand."""

from pytest import approx

from keycadence.queries import keys as key_queries
from keycadence.queries import lessons as lesson_queries
from tests.support import values, write_tables


def make_stamp(day: str, minute: int = 0) -> str:
    return f"2024-{day}T10:{minute:02}:00.000Z"


def with_row_ids(rows: list[dict]) -> list[dict]:
    return [{"id": row_id, "user_id": 1, **row} for row_id, row in enumerate(rows)]


def lesson(time_stamp: str | None, wpm: float | None = None, **extra_fields) -> dict:
    return {"time_stamp": time_stamp, "speed": wpm and 5.0 * wpm, **extra_fields}


def make_key_row(
    time_stamp: str | None, key: str, hits, misses, latency=None, **extra_fields
) -> dict:
    metrics = {"hit_count": hits, "miss_count": misses, "time_to_type_ms": latency}
    return {
        "time_stamp": time_stamp,
        "key_char": key,
        "code_point": ord(key),
        **metrics,
        **extra_fields,
    }


def tables(folder, lessons=(), keystats=(), **extra_tables) -> str:
    raw_tables = {
        "lessons_raw": with_row_ids(lessons),
        "keystats_raw": with_row_ids(keystats),
    }
    return write_tables(folder, **raw_tables, **extra_tables)


def test_weak_key_history_scores_keys_as_of_each_month(spark, tmp_path):
    rows = [
        make_key_row(make_stamp("01-05"), "a", 180, 20, 100),
        make_key_row(make_stamp("01-31"), "b", 50, 50, 100),
        make_key_row(make_stamp("03-01"), "b", 50, 50, 100),
        make_key_row(make_stamp("02-30"), "c", 900, 900, 900),
    ]
    result_df = key_queries.weak_key_history(spark, tables(tmp_path, keystats=rows))
    assert values(result_df, *result_df.columns[1:]) == [
        ("2024-01", "a", 1, 200, approx(0.6 * 0.1 + 0.3), None),
        ("2024-03", "a", 2, 200, approx(0.6 * 0.1 + 0.3), 1),
        ("2024-03", "b", 1, 200, approx(0.6 * 0.5 + 0.3), None),
    ]


def test_period_metrics_weight_by_lesson_and_lag_exactly_one_period(spark, tmp_path):
    lessons = [
        lesson(make_stamp("01-28"), 10, length=100, errors=5),
        *[lesson(make_stamp("01-29"), 20)] * 2,
        lesson(make_stamp("02-04"), 50, length=0, errors=1),
        lesson(make_stamp("02-12"), 60),
    ]
    keystats = [
        make_key_row(make_stamp("02-20"), "a", 3, 1, 80),
        make_key_row(make_stamp("02-20"), "b", None, 9, 0),
    ]
    result_df = lesson_queries.period_metrics(
        spark, tables(tmp_path, lessons, keystats)
    )
    rows = values(result_df, *result_df.columns[1:])
    assert [row[1:] for row in rows if row[0] == "week"] == [
        ("2024-01-22", 1, 1, 10, 0.05, 0, None, None),
        ("2024-01-29", 3, 2, 30, None, 0, None, 10),
        ("2024-02-12", 1, 1, 60, None, 0, None, None),
        ("2024-02-19", 0, 0, None, None, 4, 40, 60),
    ]
    for grain in ("week", "month", "year"):
        assert sum(row[2] for row in rows if row[0] == grain) == len(lessons)


def test_returning_to_a_layout_starts_a_new_run(spark, tmp_path):
    history = [
        ("en", 10),
        (" EN ", None),
        ("", 99),
        *[("en", 40)] * 4,
        ("de", 20),
        ("en", 50),
    ]
    lessons = [
        lesson(make_stamp("01-01", n), wpm, layout=name)
        for n, (name, wpm) in enumerate(history)
    ]
    result_df = lesson_queries.layout_spells(spark, tables(tmp_path, lessons[::-1]))
    assert values(result_df, *result_df.columns[1:]) == [
        (1, "en", make_stamp("01-01"), make_stamp("01-01", 7), 6, None, None, 32.5),
        (2, "de", make_stamp("01-01", 7), make_stamp("01-01", 8), 1, "en", 40, 20),
        (3, "en", make_stamp("01-01", 8), None, 1, "de", 20, 50),
    ]


def test_leaderboard_reports_previous_rank_outside_top_ten(spark, tmp_path):
    lessons = [
        lesson(make_stamp("01-07"), 50, user_id=user_id) for user_id in range(1, 13)
    ] * 5
    lessons += [
        lesson(make_stamp("01-08"), wpm, user_id=12) for wpm in (1, 60, 70, 80, 90, 900)
    ]
    lessons += [
        lesson(make_stamp("01-08"), wpm, user_id=1) for wpm in (99, 99, 99, 99, 0)
    ]
    lessons += [lesson(make_stamp("01-22"), 30, user_id=12)] * 5
    result_df = lesson_queries.weekly_leaderboard(spark, tables(tmp_path, lessons))
    assert values(result_df, *result_df.columns) == [
        *(("2024-01-01", rank, rank, 5, 50, None) for rank in range(1, 11)),
        ("2024-01-08", 1, 12, 6, 75, 12),
        ("2024-01-22", 1, 12, 5, 30, None),
    ]


def test_peers_with_equal_rates_share_a_rank(spark, tmp_path):
    user_stats = [
        (180, 20, 300),
        (360, 40, 100),
        (100, 100, 200),
        (200, 0, 400),
        (199, 0, 1),
    ]
    rows = [
        make_key_row(None, "a", *stats, user_id=n) for n, stats in enumerate(user_stats)
    ]
    rows.append(make_key_row(None, "a", 500, 0, user_id=9))
    result_df = key_queries.key_peer_ranks(spark, tables(tmp_path, keystats=rows))
    ranks = enumerate([(2, 3), (2, 1), (4, 2), (1, 4)])
    expected = [(user_id, 4, *user_ranks, 0.1, 250) for user_id, user_ranks in ranks]
    assert values(result_df, "user_id", *result_df.columns[5:]) == expected


def test_outlier_detection_is_scale_invariant(spark, tmp_path):
    speeds = [1, 48, 48, 50, 50, 50, 50, 52, 52, 60, 61]
    lessons = [
        lesson(None, wpm * scale, user_id=scale) for scale in (1, 7) for wpm in speeds
    ]
    lessons += [lesson(None, wpm, user_id=8) for wpm in speeds[:9]]
    lessons += [lesson(None, wpm, user_id=9) for wpm in [50] * 10 + [900]]
    result_df = lesson_queries.outlier_lessons(spark, tables(tmp_path, lessons))
    outliers = [
        (0, approx(0.6745 * -49 / 2), "slow"),
        (10, approx(0.6745 * 11 / 2), "fast"),
    ]
    expected = [
        (first_id + offset, *rest) for first_id in (0, 11) for offset, *rest in outliers
    ]
    assert values(result_df, "id", "score", "kind") == expected


def test_each_key_row_maps_to_one_finger_or_null(spark, tmp_path):
    lessons = [
        lesson(make_stamp("01-01"), layout=" EN "),
        lesson(make_stamp("01-01"), layout="de"),
    ]
    lessons.append(lesson(None, layout="en"))
    rows = [
        make_key_row(make_stamp("01-01"), "a", 8, 2, 100),
        make_key_row(make_stamp("01-01"), "a", None, 3, 0),
    ]
    rows += [
        make_key_row(make_stamp("01-01"), "b", 1, 0),
        make_key_row(None, "a", 1, 0),
        make_key_row("x", "a", 1, 1),
    ]
    key_positions = [
        ("en", 97, "left", "little", "home"),
        ("de", 97, "right", "ring", "upper"),
    ]
    result_df = key_queries.finger_metrics(
        spark, tables(tmp_path, lessons, rows, layout_keys=key_positions)
    )
    assert values(result_df, *result_df.columns[1:]) == [
        ("left", "little", "home", 2, 10, 5, 0.5, 50),
        (None, None, None, 3, 4, 1, 0.25, None),
    ]


def test_personal_bests_smoothing_and_streaks_for_one_user(spark, tmp_path):
    wpm_by_day = {"02-27": 40, "02-28": 40, "03-01": 30, "03-02": 50, "03-09": None}
    folder = tables(
        tmp_path, [lesson(make_stamp(day), wpm) for day, wpm in wpm_by_day.items()]
    )
    personal_bests_df = lesson_queries.personal_bests(spark, folder)
    assert values(personal_bests_df, *personal_bests_df.columns[3:]) == [
        (1, 40, None, None),
        (4, 50, 40, 3),
    ]
    smoothed_rows = values(
        lesson_queries.smoothed_wpm(spark, folder), "lesson_no", "smoothed_wpm"
    )
    assert [wpm for _, wpm in smoothed_rows] == approx([40, 40, 39, 40.1])
    streaks_df = lesson_queries.practice_streaks(spark, folder)
    assert values(streaks_df, "first_date", "days", "break_days", "is_longest") == [
        ("2024-02-27", 2, None, True),
        ("2024-03-01", 2, 1, False),
        ("2024-03-09", 1, 6, False),
    ]


def test_key_becomes_stale_after_exactly_two_weeks(spark, tmp_path):
    day_key_pairs = [("03-01", "a"), ("03-02", "b"), ("03-15", "c"), ("03-15", "d")]
    rows = [make_key_row(make_stamp(day), key, 4, 1) for day, key in day_key_pairs]
    result_df = key_queries.stale_keys(spark, tables(tmp_path, keystats=rows))
    assert values(result_df, *result_df.columns[1:]) == [
        ("a", 5, "2024-03-01", "2024-03-15", 14, 2)
    ]


def test_cohorts_weight_users_equally_and_skip_inactive_months(spark, tmp_path):
    lessons = [
        *[lesson(make_stamp("01-31"), 10)] * 3,
        lesson(make_stamp("01-01"), 30, user_id=2),
    ]
    lessons.append(lesson(make_stamp("03-01")))
    result_df = lesson_queries.cohort_retention(spark, tables(tmp_path, lessons))
    assert values(result_df, *result_df.columns) == [
        ("2024-01", 0, 2, 2, 1, 20),
        ("2024-01", 2, 2, 1, 0.5, None),
    ]
