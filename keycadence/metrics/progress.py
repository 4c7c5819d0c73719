"""Per-typist progress metrics: summary, personal bests, smoothed speed, outliers and layout runs.

These metrics need the order or median of individual lessons, and a shared account may have
billions of them. To handle that skew they use `operators.ordered` and `operators.quantiles`, which
never sort all of a typist's rows in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    expr,
    flatten,
    inline,
    lag,
    lit,
    log,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from keycadence.functions import measures
from keycadence.functions.measures import mean_from_totals, sum_columns, wpm
from keycadence.functions.stamps import (
    from_epoch_day,
    filter_valid_dates,
    to_epoch_day,
    is_valid_timestamp,
)
from keycadence.functions.text import normalize_label
from keycadence.operators.joins import salted_join
from keycadence.operators.ordered import (
    RunningAggregate,
    agg_preceding,
    agg_following,
    agg_over_group,
    split_overlapping_chunks,
    top_n_per_group,
    with_row_number,
)
from keycadence.operators.quantiles import exact_quantiles
from keycadence.operators.segmentation import optimal_segment_lengths
from keycadence.operators.smoothing import with_exponential_smoothing
from keycadence.schemas import TYPIST_KEY
from keycadence.workspace import stage

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_Z = 0.6745


def filter_timed_lessons(lessons: DataFrame) -> DataFrame:
    """Keep lessons with a positive speed and a valid timestamp, and add `wpm`."""
    return lessons.filter((col("speed") > 0) & is_valid_timestamp()).withColumn(
        "wpm", wpm()
    )


def number_lessons(lessons: DataFrame, **running_aggs: RunningAggregate) -> DataFrame:
    """Add `lesson_no` and running aggregates per typist, ordered by timestamp and then id."""
    return with_row_number(
        lessons, TYPIST_KEY, ["time_stamp", "id"], "lesson_no", **running_aggs
    )


def typist_summary(lessons: DataFrame, window_size: int = 10) -> DataFrame:
    """Summarize each typist's total practice, accuracy and speed.

    Starting and current speed are averaged over the first and last `window_size` lessons.
    """
    valid_df = lessons.filter(is_valid_timestamp()).withColumn("wpm", wpm())
    additive_cols = ("time_ms", "length", "errors")
    daily_df = valid_df.groupBy("user_id", to_epoch_day("time_stamp").alias("day")).agg(
        count("*").alias("lessons"),
        F.sum("wpm").alias("wpm_sum"),
        count("wpm").alias("wpm_count"),
        *measures.exact_sums(*additive_cols),
    )
    summary_df = daily_df.groupBy("user_id").agg(
        count("*").alias("active_days"),
        from_epoch_day(F.min("day")).alias("first_date"),
        from_epoch_day(F.max("day")).alias("last_date"),
        *sum_columns("lessons", "wpm_sum", "wpm_count", *additive_cols),
    )
    speeds_df = valid_df.filter("wpm IS NOT NULL").select(
        "user_id", "time_stamp", "id", "wpm"
    )
    for name, direction in (("start_wpm", asc), ("current_wpm", desc)):
        order_by = [direction("time_stamp"), direction("id")]
        top_n_df = top_n_per_group(
            speeds_df, TYPIST_KEY, order_by, window_size, "place"
        )
        means_df = top_n_df.groupBy("user_id").agg(avg("wpm").alias(name))
        summary_df = summary_df.join(means_df, "user_id", "left")
    medians_df = exact_quantiles(valid_df, TYPIST_KEY, "wpm", {"median_wpm": 0.5})
    return summary_df.join(medians_df, "user_id", "left").select(
        "user_id",
        "lessons",
        "active_days",
        "first_date",
        "last_date",
        measures.try_cast_bigint("time_ms").alias("practice_ms"),
        mean_from_totals("wpm").alias("avg_wpm"),
        "median_wpm",
        (1 - measures.error_rate(col("errors"), col("length"))).alias("accuracy"),
        "start_wpm",
        "current_wpm",
    )


def personal_bests(lessons: DataFrame) -> DataFrame:
    """Return the lessons that were faster than all of the typist's earlier lessons."""
    numbered_df = number_lessons(
        filter_timed_lessons(lessons), beaten=agg_preceding("max", "speed")
    )
    output_cols = ("id", "user_id", "time_stamp", "lesson_no", "wpm")
    new_bests_df = numbered_df.filter("beaten IS NULL OR speed > beaten")
    bests_df = stage(new_bests_df.select(*output_cols, "speed", "beaten"))
    # A typist's bests have distinct speeds, so `beaten` is a unique join key to the previous best.
    previous_df = bests_df.selectExpr(
        "user_id", "speed AS beaten", "lesson_no AS previous_no"
    )
    return bests_df.join(previous_df, ["user_id", "beaten"], "left").select(
        *output_cols,
        wpm("beaten").alias("previous_wpm"),
        expr("lesson_no - previous_no").alias("lessons_since"),
    )


def smoothed_wpm(lessons: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Return each lesson's speed, exponentially smoothed over the typist's full history."""
    output_cols = ("id", "user_id", "lesson_no", "wpm")
    numbered_df = stage(
        number_lessons(filter_timed_lessons(lessons)).select(*output_cols)
    )
    smoothed_df = with_exponential_smoothing(
        numbered_df, TYPIST_KEY, "lesson_no", "wpm", alpha, "smoothed_wpm"
    )
    return smoothed_df.select(*output_cols, "smoothed_wpm")


def outlier_lessons(
    lessons: DataFrame, min_lessons: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Return lessons whose speed is an outlier for their typist, by modified z-score.

    The score uses the median and the median absolute deviation (MAD), which are robust to outliers.
    """
    output_cols = ("id", "user_id", "time_stamp", wpm().alias("wpm"))
    speeds_df = lessons.filter("speed IS NOT NULL").select(*output_cols)
    medians_df = exact_quantiles(speeds_df, TYPIST_KEY, "wpm", {"median_wpm": 0.5})
    medians_df = medians_df.filter(col("group_size") >= min_lessons).drop("group_size")
    with_median_df = stage(salted_join(speeds_df, medians_df, TYPIST_KEY, "id"))
    centred_wpm = col("wpm") - col("median_wpm")
    deviations_df = with_median_df.withColumn("deviation", F.abs(centred_wpm))
    mad_df = exact_quantiles(
        deviations_df, TYPIST_KEY, "deviation", {"mad_wpm": 0.5}
    ).drop("group_size")
    return (
        salted_join(with_median_df, mad_df, TYPIST_KEY, "id")
        .withColumn("score", try_divide(_MAD_TO_Z * centred_wpm, "mad_wpm"))
        .filter(F.abs("score") > threshold)
        .withColumn("kind", when(col("score") > 0, "fast").otherwise("slow"))
    )


def _find_layout_run_starts(numbered_df: DataFrame, window_size: int) -> DataFrame:
    """Return the first lesson of each layout run, with mean speed before and after the switch."""
    chunks_df = split_overlapping_chunks(
        numbered_df, "lesson_no", before=window_size, after=window_size
    )
    chunk_window = Window.partitionBy("user_id", "chunk").orderBy("lesson_no")
    run_window = Window.partitionBy("user_id", "chunk", "spell").orderBy("lesson_no")
    is_run_start = ~col("layout").eqNullSafe(col("previous_layout"))
    rolling_means = {
        "wpm_after": avg("wpm").over(run_window.rowsBetween(0, window_size - 1)),
        "wpm_so_far": avg("wpm").over(run_window.rowsBetween(1 - window_size, 0)),
    }
    return (
        chunks_df.withColumn("previous_layout", lag("layout").over(chunk_window))
        .withColumn("spell", count_if(is_run_start).over(chunk_window))
        .withColumns(rolling_means)
        .withColumn("wpm_before", lag("wpm_so_far").over(chunk_window))
        .filter(is_run_start & ~col("is_context"))
        .select(*numbered_df.columns, "previous_layout", "wpm_before", "wpm_after")
    )


def layout_runs(lessons: DataFrame, window_size: int = 5) -> DataFrame:
    """Return each typist's runs of consecutive lessons on the same layout.

    Speed before and after each switch is averaged over up to `window_size` lessons.
    """
    valid_df = (
        lessons.filter(is_valid_timestamp())
        .withColumns({"layout": normalize_label("layout"), "wpm": wpm()})
        .select("id", "user_id", "time_stamp", "layout", "wpm")
        .filter("layout IS NOT NULL")
    )
    numbered_df = number_lessons(valid_df, all_lessons=agg_over_group("sum", lit(1)))
    run_starts_df = stage(_find_layout_run_starts(numbered_df, window_size))
    next_run_aggs = {
        "next_start": agg_following("min", "lesson_no"),
        "valid_to": agg_following("min", "time_stamp"),
    }
    runs_df = with_row_number(
        run_starts_df, TYPIST_KEY, ["lesson_no"], "spell_no", **next_run_aggs
    )
    return runs_df.selectExpr(
        "user_id",
        "spell_no",
        "layout",
        "time_stamp AS valid_from",
        "valid_to",
        "coalesce(next_start, all_lessons + 1) - lesson_no AS lessons",
        "previous_layout",
        "wpm_before",
        "wpm_after",
    )


def progress_phases(
    lessons: DataFrame, min_days: int = 5, penalty: float = 0.05
) -> DataFrame:
    """Segment each typist's active days into phases of stable median speed.

    Segmentation runs on log speed, so `penalty`, the cost of an additional phase, has the same
    effect for slow and fast typists. Each typist's series has at most one value per calendar day.
    """
    valid_df = filter_valid_dates(lessons.filter("speed > 0")).withColumn(
        "day", to_epoch_day()
    )
    daily_df = exact_quantiles(valid_df, ["user_id", "day"], "speed", {"median": 0.5})
    point = struct("day", log(wpm("median")).alias("level"))
    series_df = daily_df.groupBy("user_id").agg(
        sort_array(collect_list(point)).alias("points")
    )
    segmented_df = series_df.withColumn(
        "lengths", optimal_segment_lengths("points.level", min_days, penalty)
    )
    phase_numbers = flatten(
        transform("lengths", lambda length, index: array_repeat(index + 1, length))
    )
    labelled_df = segmented_df.select(
        "user_id", inline(arrays_zip("points", phase_numbers.alias("phase_no")))
    )
    return labelled_df.groupBy(
        "user_id", col("phase_no").cast("bigint").alias("phase_no")
    ).agg(
        from_epoch_day(F.min("points.day")).alias("first_date"),
        from_epoch_day(F.max("points.day")).alias("last_date"),
        count("*").alias("active_days"),
        exp(avg("points.level")).alias("level_wpm"),
    )
