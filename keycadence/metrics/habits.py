"""Practice habit metrics: sessions, streaks, hour-of-week activity and cohort retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    substring,
    trunc,
    try_divide,
    when,
    year,
)

from keycadence.functions.measures import (
    error_rate,
    exact_sums,
    lesson_error_rate,
    mean_from_totals,
    try_cast_bigint,
    sum_columns,
    wpm,
)
from keycadence.functions.stamps import (
    from_epoch_day,
    filter_valid_dates,
    to_epoch_day,
    date_prefix,
    parse_timestamp,
    is_valid_timestamp,
    extract_month,
    format_timestamp,
)
from keycadence.metrics.progress import filter_timed_lessons
from keycadence.operators.ordered import top_n_per_group
from keycadence.operators.sessions import time_slot, with_session_number
from keycadence.schemas import EXACT_DECIMAL, TYPIST_KEY
from keycadence.workspace import stage

SESSION_GAP = timedelta(minutes=30)

SPAN_TOTALS = {
    "lessons": "bigint",
    "time_ms": EXACT_DECIMAL,
    "length": EXACT_DECIMAL,
    "errors": EXACT_DECIMAL,
    "wpm_sum": "double",
    "wpm_count": "bigint",
}


def _with_time_slots(lessons: DataFrame, gap: timedelta) -> DataFrame:
    return lessons.withColumn("instant", parse_timestamp()).withColumn(
        "slot", time_slot("instant", gap)
    )


def lesson_spans(lessons: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate lessons into `SPAN_TOTALS` per user and time slot, for sessionization."""
    return (
        _with_time_slots(lessons.filter(is_valid_timestamp()), gap)
        .groupBy("user_id", "slot")
        .agg(
            F.min("instant").alias("first_at"),
            F.max("instant").alias("last_at"),
            count("*").alias("lessons"),
            *exact_sums("time_ms", "length", "errors"),
            F.sum(wpm()).alias("wpm_sum"),
            count("speed").alias("wpm_count"),
        )
    )


def merge_session_spans(
    spans: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge spans into one per user and `session_no`, also computing any `extra_aggs`."""
    bounds = (F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    sessionized = with_session_number(spans, TYPIST_KEY, gap)
    return sessionized.groupBy("user_id", "session_no").agg(
        *bounds, *sum_columns(*SPAN_TOTALS), *extra_aggs
    )


def practice_sessions(lessons: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's lessons into sessions, with consecutive lessons at most `gap` apart."""
    return merge_session_spans(lesson_spans(lessons, gap), gap).select(
        "user_id",
        "session_no",
        format_timestamp("first_at").alias("first_stamp"),
        format_timestamp("last_at").alias("last_stamp"),
        "lessons",
        try_cast_bigint("time_ms").alias("practice_ms"),
        mean_from_totals("wpm").alias("avg_wpm"),
        error_rate(col("errors"), col("length")).alias("error_rate"),
    )


def session_fatigue(
    lessons: DataFrame, gap: timedelta = SESSION_GAP, last_position: int = 20
) -> DataFrame:
    """Compute error rate and speed relative to the session mean, by lesson position in the session.

    Single-lesson sessions are excluded. Positions from `last_position` onward share one bucket, so
    only the first few lessons of each time slot need to be ranked. That bucket is the total of the
    slots that reach `last_position`, minus their lessons at earlier positions.
    """
    timed_lessons = filter_timed_lessons(lessons)
    session_window = Window.partitionBy("user_id", "session_no")
    session_cols = {
        "reached": F.sum("lessons").over(session_window.orderBy("slot")),
        "session_count": F.sum("lessons").over(session_window),
        "session_sum": F.sum("wpm_sum").over(session_window),
    }
    slots = stage(
        with_session_number(lesson_spans(timed_lessons, gap), TYPIST_KEY, gap)
        .withColumns(session_cols)
        .withColumns(
            {"before": expr("reached - lessons"), "usual": mean_from_totals("session")}
        )
        .filter("session_count > 1")
    )
    slot_key = ["user_id", "slot"]
    early_lessons = (
        top_n_per_group(
            _with_time_slots(timed_lessons, gap),
            slot_key,
            ["instant", "id"],
            last_position - 1,
            "place",
        )
        .join(slots.select(*slot_key, "before", "reached", "usual"), slot_key)
        .withColumn("position", expr("before + place"))
        .filter(col("position") < last_position)
    )
    reaches_last = col("reached") >= last_position
    add_only = create_map("position", lit(1))
    add_and_retract = create_map("position", lit(1), lit(last_position), lit(-1))
    signs = explode(when(reaches_last, add_and_retract).otherwise(add_only)).alias(
        "position", "sign"
    )
    lesson_deltas = early_lessons.select(
        signs, "wpm", "usual", "length", "errors"
    ).selectExpr(
        "position", "sign", "sign * wpm / usual", "sign * length", "sign * errors"
    )
    slot_totals = slots.filter(reaches_last).selectExpr(
        f"{last_position}L AS position",
        "lessons",
        "wpm_sum / usual AS ratios",
        "length",
        "errors",
    )
    totals = (
        slot_totals.union(lesson_deltas)
        .groupBy("position")
        .agg(*sum_columns(*slot_totals.columns[1:]))
    )
    return totals.filter("lessons > 0").select(
        "position",
        "lessons",
        expr("ratios / lessons").alias("relative_speed"),
        error_rate(col("errors"), col("length")).alias("error_rate"),
    )


def practice_streaks(lessons: DataFrame) -> DataFrame:
    """Return each user's streaks of consecutive practice days, with the gap before each streak."""
    user_window = Window.partitionBy("user_id")
    daily_counts = (
        filter_valid_dates(lessons)
        .groupBy("user_id", to_epoch_day().alias("day"))
        .count()
    )
    streaks = (
        daily_counts.withColumn(
            "streak", col("day") - row_number().over(user_window.orderBy("day"))
        )
        .groupBy("user_id", "streak")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            count("*").alias("days"),
            F.sum("count").alias("lessons"),
        )
    )
    break_days = col("first") - lag("last").over(user_window.orderBy("first")) - 1
    return streaks.select(
        "user_id",
        from_epoch_day("first").alias("first_date"),
        from_epoch_day("last").alias("last_date"),
        "days",
        "lessons",
        break_days.cast("bigint").alias("break_days"),
        (row_number().over(user_window.orderBy(desc("days"), "first")) == 1).alias(
            "is_longest"
        ),
    )


def hour_of_week_profile(lessons: DataFrame) -> DataFrame:
    """Aggregate lessons by UTC weekday and hour, with speed relative to each user's own mean."""
    weekday = (
        (F.weekday(date_prefix().try_cast("date")) + 1).cast("bigint").alias("weekday")
    )
    hour = substring("time_stamp", 12, 2).try_cast("bigint").alias("hour")
    user_window = Window.partitionBy("user_id")
    user_avg_wpm = F.sum("wpm").over(user_window) / F.sum("lessons").over(user_window)
    return (
        filter_timed_lessons(lessons)
        .groupBy("user_id", weekday, hour)
        .agg(
            count("*").alias("lessons"),
            *sum_columns("wpm"),
            *exact_sums("length", "errors"),
        )
        .withColumn("relative", try_divide("wpm", user_avg_wpm))
        .groupBy("weekday", "hour")
        .agg(
            F.sum("lessons").alias("lessons"),
            count("*").alias("typists"),
            (F.sum("wpm") / F.sum("lessons")).alias("avg_wpm"),
            (F.sum("relative") / F.sum("lessons")).alias("relative_speed"),
            lesson_error_rate().alias("error_rate"),
        )
    )


def cohort_retention(lessons: DataFrame) -> DataFrame:
    """Compute monthly retention and average speed for user cohorts defined by first active month."""
    month = trunc(col("date").try_cast("date"), "month").alias("month")
    cohorts = (
        filter_valid_dates(lessons)
        .groupBy("user_id", month)
        .agg(avg(wpm()).alias("wpm"))
        .withColumn("start", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("start", "month")
        .agg(count("*").alias("active_typists"), avg("wpm").alias("avg_wpm"))
        .withColumn(
            "cohort_size", F.max("active_typists").over(Window.partitionBy("start"))
        )
    )
    month_offset = (
        (year("month") - year("start")) * 12 + F.month("month") - F.month("start")
    )
    return cohorts.select(
        extract_month("start").alias("cohort"),
        month_offset.cast("bigint").alias("month_no"),
        "cohort_size",
        "active_typists",
        expr("active_typists / cohort_size").alias("retention"),
        "avg_wpm",
    )
