"""Time series metrics by period, calendar day, text type and key.

All windows run over rows already aggregated to a daily or coarser grain, so partition size is
bounded by the date range, not by practice volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    dense_rank,
    explode,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from keycadence.functions import measures
from keycadence.functions.measures import (
    mean_from_totals,
    try_cast_bigint,
    sum_columns,
    wpm,
)
from keycadence.functions.stamps import (
    from_epoch_day,
    extract_date,
    filter_valid_dates,
    to_epoch_day,
    date_prefix,
    has_valid_date,
    extract_month,
    period_start,
)
from keycadence.metrics import daily, keys
from keycadence.schemas import DAY_TOTALS, KEY_TOTALS, TYPIST_KEY

GRAINS = ("week", "month", "year")


def _daily_speed(lessons: DataFrame, *by: str) -> DataFrame:
    return (
        filter_valid_dates(lessons)
        .groupBy("user_id", *by, "date")
        .agg(
            count("*").alias("num_lessons"),
            avg(wpm()).alias("avg_wpm"),
            measures.lesson_error_rate().alias("error_rate"),
        )
    )


def lag_if_consecutive(
    value_col: str, period_col: str, expected_period: Column, window: WindowSpec
) -> Column:
    """Return the previous row's value if its period equals `expected_period`, otherwise null."""
    return when(
        lag(period_col).over(window) == expected_period, lag(value_col).over(window)
    )


def period_metrics(lessons: DataFrame, keystats: DataFrame) -> DataFrame:
    """Aggregate each typist's metrics by week, month and year, with the previous period's speed."""
    key_totals_df = keystats.groupBy("user_id", date_prefix().alias("time_stamp")).agg(
        measures.total_keystrokes().alias("total_keystrokes"),
        *measures.latency_totals(),
    )
    combined_df = daily.lesson_totals(lessons).unionByName(
        key_totals_df, allowMissingColumns=True
    )
    daily_df = combined_df.groupBy("user_id", extract_date().alias("date")).agg(
        *sum_columns(*DAY_TOTALS)
    )

    def build_period_struct(grain: str) -> Column:
        start = period_start("date", grain)
        previous_start = trunc(date_sub(start.cast("date"), 1), grain).cast("string")
        return struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            previous_start.alias("before"),
        )

    periods_df = (
        daily_df.select("*", inline(array(*map(build_period_struct, GRAINS))))
        .filter("period_start IS NOT NULL")
        .groupBy("user_id", "grain", "period_start", "before")
        .agg(count("num_lessons").alias("active_days"), *sum_columns(*DAY_TOTALS))
        .fillna(0, "num_lessons")
        .withColumn("avg_wpm", mean_from_totals("wpm"))
    )
    period_window = Window.partitionBy("user_id", "grain").orderBy("period_start")
    previous_wpm = lag_if_consecutive(
        "avg_wpm", "period_start", col("before"), period_window
    )
    return periods_df.select(
        "user_id",
        "grain",
        "period_start",
        "num_lessons",
        "active_days",
        "avg_wpm",
        measures.error_rate(col("total_errors"), col("total_chars")).alias(
            "error_rate"
        ),
        try_cast_bigint(zeroifnull("total_keystrokes")).alias("total_keystrokes"),
        mean_from_totals("latency").alias("avg_latency"),
        previous_wpm.alias("previous_wpm"),
    )


def calendar_rolling_metrics(
    lessons: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute rolling speed over calendar-day windows.

    Gaps between active days are filled for as long as the largest window still contains data.
    """
    typist_window = Window.partitionBy("user_id").orderBy("day")
    gap_end = coalesce(lead("day").over(typist_window) - 1, "day")
    active_df = (
        _daily_speed(lessons)
        .withColumn("day", to_epoch_day())
        .withColumn("until", least(gap_end, col("day") + max(window_sizes) - 1))
    )
    exploded_days = posexplode(sequence("day", "until")).alias("idle_days", "day")
    is_active = col("idle_days") == 0
    filled_df = active_df.select(
        "user_id", "num_lessons", "avg_wpm", exploded_days
    ).withColumns(
        {
            "num_lessons": when(is_active, col("num_lessons")).otherwise(0),
            "avg_wpm": when(is_active, col("avg_wpm")),
        }
    )
    rolling_windows = {
        n: typist_window.rangeBetween(1 - n, Window.currentRow) for n in window_sizes
    }
    return filled_df.select(
        "user_id",
        from_epoch_day("day").alias("date"),
        "num_lessons",
        "avg_wpm",
        *(
            count_if(is_active).over(rolling_windows[n]).alias(f"active_days_{n}d")
            for n in window_sizes
        ),
        *(
            avg("avg_wpm").over(rolling_windows[n]).alias(f"wpm_{n}d")
            for n in window_sizes
        ),
    )


def text_type_rolling_metrics(lessons: DataFrame) -> DataFrame:
    """Compute daily and rolling speed and error rate per typist and text type."""
    rolling_specs = {
        name: spec
        for name, spec in daily.ROLLING_MEANS.items()
        if spec[0] != "avg_latency"
    }
    daily_df = _daily_speed(lessons, "text_type")
    return daily.add_rolling_metrics(daily_df, ["user_id", "text_type"], rolling_specs)


def compare_to_rolling_speed(
    feed: DataFrame, lessons: DataFrame, window_size: int = 7
) -> DataFrame:
    """Compare each message's speed to the typist's rolling speed on their latest prior stored day.

    This is an as-of join at daily grain: feed dates are unioned with the stored dates, the rolling
    speed is forward-filled from earlier dates, and messages are then joined on typist and date.
    """
    messages_df = (
        filter_valid_dates(feed.filter("speed > 0"))
        .select("message_id", "user_id", "date", wpm().alias("wpm"))
        .distinct()
    )
    daily_df = _daily_speed(lessons.filter("speed > 0"))
    rolling_df = daily.add_rolling_metrics(
        daily_df, TYPIST_KEY, {"form_wpm": ("avg_wpm", window_size)}
    )
    rolling_struct = struct(col("date").alias("form_date"), "form_wpm").alias("form")
    timeline_df = rolling_df.select("user_id", "date", rolling_struct).unionByName(
        messages_df.select("user_id", "date").distinct(), allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("user_id").orderBy("date", isnotnull("form"))
    as_of_df = (
        timeline_df.withColumn(
            "last_form", last("form", ignorenulls=True).over(as_of_window)
        )
        .filter("form IS NULL")
        .select("user_id", "date", "last_form.*")
    )
    return messages_df.join(as_of_df, ["user_id", "date"], "left").select(
        *messages_df.columns,
        "form_date",
        "form_wpm",
        try_divide("wpm", "form_wpm").alias("ratio"),
    )


def key_daily_trends(keystats: DataFrame) -> DataFrame:
    """Compute daily miss rate and latency per typist and key, with rolling means.

    The rolling means cover the key's last seven active days.
    """
    daily_df = keys.with_rates(
        keys.key_counts(filter_valid_dates(keystats), ["user_id", "date"])
    )
    key_window = Window.partitionBy("user_id", "key").orderBy("date")
    rolling_window = key_window.rowsBetween(-6, Window.currentRow)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_df.select(
        "user_id",
        "key",
        "date",
        "attempts",
        "errors",
        "miss_rate",
        "avg_latency",
        avg("miss_rate").over(rolling_window).alias("rolling_7d_miss_rate"),
        avg("avg_latency").over(rolling_window).alias("rolling_7d_latency"),
        try_cast_bigint(
            zeroifnull(F.sum("attempts_sum").over(cumulative_window))
        ).alias("attempts_so_far"),
    )


def weak_key_history(keystats: DataFrame) -> DataFrame:
    """Return a snapshot of each typist's weak keys at the end of every active month.

    Key rows are scanned once. Each key's running totals are forward-filled through the typist's
    later months until the key is typed again, and each monthly snapshot is scored independently.
    """
    valid_df = keystats.filter(has_valid_date()).withColumn("month", extract_month())
    month_window = Window.partitionBy("user_id").orderBy("month")
    key_window = Window.partitionBy("user_id", "key").orderBy("month_no")
    last_month = F.max("month_no").over(Window.partitionBy("user_id"))
    snapshot_key = ["user_id", "month_no"]
    snapshots_df = (
        keys.key_counts(valid_df, ["user_id", "month"])
        .withColumn("month_no", dense_rank().over(month_window))
        .withColumn(
            "until", coalesce(lead("month_no").over(key_window) - 1, last_month)
        )
        .withColumns({name: F.sum(name).over(key_window) for name in KEY_TOTALS})
        .withColumn("month_no", explode(sequence("month_no", "until")))
        .withColumn("month", F.max("month").over(Window.partitionBy(*snapshot_key)))
    )
    ranked_df = keys.weak_keys(
        keys.with_scores(keys.with_rates(snapshots_df), snapshot_key), snapshot_key
    )
    previous_rank = lag_if_consecutive(
        "weak_rank", "month_no", col("month_no") - 1, key_window
    )
    output_cols = ("user_id", "month", "key", "weak_rank", "attempts", "weak_score")
    return ranked_df.select(*output_cols, previous_rank.alias("previous_rank"))
