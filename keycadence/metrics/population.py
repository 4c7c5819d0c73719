"""Metrics across all typists: totals, leaderboards, benchmarks and active typist counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from keycadence.functions.measures import exact_sums, lesson_error_rate, total, wpm
from keycadence.functions.stamps import (
    HOUR_MS,
    from_epoch_day,
    filter_valid_dates,
    to_epoch_day,
    period_start,
)
from keycadence.functions.text import normalize_label
from keycadence.metrics.progress import number_lessons, filter_timed_lessons
from keycadence.metrics.trends import lag_if_consecutive
from keycadence.operators.joins import salted_join
from keycadence.operators.ordered import (
    agg_preceding,
    with_bucket_index,
    with_row_number,
)
from keycadence.operators.quantiles import exact_quantiles
from keycadence.workspace import stage

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_PRECISION = 14
# This many splits bound the percentile rank error to 0.4%; the sketch adds at most 0.1%.
_NUM_QUANTILE_SPLITS = 127
_QUANTILE_ACCURACY = 1000


def layout_text_type_totals(lessons: DataFrame) -> DataFrame:
    """Aggregate speed and error rate by layout and text type, with subtotals and a grand total."""
    per_typist_df = (
        lessons.groupBy("layout", "text_type", "user_id")
        .agg(
            count("*").alias("lessons"),
            F.sum(wpm()).alias("wpm_sum"),
            count("speed").alias("wpm_count"),
            *exact_sums("length", "errors"),
        )
        .withColumns({name: normalize_label(name) for name in ("layout", "text_type")})
    )
    grouping_levels = lit(["both", "layout", "text_type", "total"])
    cube_df = per_typist_df.cube("layout", "text_type").agg(
        get(grouping_levels, grouping_id().cast("int")).alias("level"),
        F.sum("lessons").alias("lessons"),
        count_distinct("user_id").alias("typists"),
        total("length").alias("total_chars"),
        try_divide(F.sum("wpm_sum"), F.sum("wpm_count")).alias("avg_wpm"),
        lesson_error_rate().alias("error_rate"),
    )
    return cube_df.select(
        "level", *(name for name in cube_df.columns if name != "level")
    )


def weekly_leaderboard(
    lessons: DataFrame, top_n: int = 10, min_lessons: int = 5
) -> DataFrame:
    """Return each week's `top_n` typists by median speed, with their previous week's rank."""
    valid_df = filter_valid_dates(lessons.filter("speed > 0")).withColumn(
        "week_start", period_start("date", "week")
    )
    medians_df = exact_quantiles(
        valid_df, ["user_id", "week_start"], "speed", {"median": 0.5}
    )
    eligible_df = stage(medians_df.filter(col("group_size") >= min_lessons))
    # Rank all eligible typists, since a leader's previous rank may be outside the top N.
    sortable_df = eligible_df.withColumn("slowness", -wpm("median"))
    ranked_df = with_row_number(
        sortable_df, ["week_start"], ["slowness", "user_id"], "place"
    )
    typist_window = Window.partitionBy("user_id").orderBy("week_start")
    previous_week = from_epoch_day(to_epoch_day("week_start") - 7)
    return ranked_df.select(
        "week_start",
        "place",
        "user_id",
        col("group_size").alias("lessons"),
        wpm("median").alias("median_wpm"),
        lag_if_consecutive("place", "week_start", previous_week, typist_window).alias(
            "previous_place"
        ),
    ).filter(col("place") <= top_n)


def population_learning_curve(lessons: DataFrame) -> DataFrame:
    """Compute the quartiles of typists' mean speed for each hour of cumulative practice."""
    valid_df = filter_timed_lessons(lessons).filter("time_ms > 0")
    prior_practice_ms = agg_preceding("sum", col("time_ms").cast("double"))
    hourly_means_df = stage(
        number_lessons(valid_df, practised_ms=prior_practice_ms)
        .groupBy("user_id", floor(col("practised_ms") / HOUR_MS).alias("practice_hour"))
        .agg(avg("wpm").alias("wpm"))
    )
    quartiles = {"p25_wpm": 0.25, "p50_wpm": 0.5, "p75_wpm": 0.75}
    curve_df = exact_quantiles(hourly_means_df, ["practice_hour"], "wpm", quartiles)
    return curve_df.withColumnRenamed("group_size", "typists")


def speed_percentile_ranks(lessons: DataFrame) -> DataFrame:
    """Estimate each lesson's speed percentile rank within its text type, to within 0.5%.

    A quantile sketch yields evenly spaced quantiles for each text type. Each lesson is bucketed
    against these splits by binary search, which avoids sorting the lessons.
    """
    valid_df = lessons.filter("speed > 0").select("id", "user_id", "text_type", "speed")
    probabilities = expr(
        f"array({', '.join(f'{(n + 0.5) / _NUM_QUANTILE_SPLITS}D' for n in range(_NUM_QUANTILE_SPLITS))})"
    )
    splits_df = valid_df.groupBy("text_type").agg(
        count("*").alias("peers"),
        percentile_approx("speed", probabilities, _QUANTILE_ACCURACY).alias("cuts"),
    )
    joined_df = salted_join(valid_df, stage(splits_df), ["text_type"], "id", "left")
    bucketed_df = with_bucket_index(
        joined_df, col("speed"), "cuts", _NUM_QUANTILE_SPLITS, "passed"
    )
    percentile_rank = (col("passed") / _NUM_QUANTILE_SPLITS).alias("standing")
    return bucketed_df.select(
        "id", "user_id", "text_type", wpm().alias("wpm"), "peers", percentile_rank
    )


def store_typist_sketches(lessons: DataFrame, location: str) -> DataFrame:
    """Write each date's `lessons` count and a HyperLogLog `sketch` of its typists.

    Overwrites the `typist_sketches` table under `location` and returns a DataFrame that reads it.
    """
    path = f"{location}/typist_sketches"
    sketch = hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("sketch")
    daily_counts_df = filter_valid_dates(lessons).groupBy("date", "user_id").count()
    sketches_df = daily_counts_df.groupBy("date").agg(
        F.sum("count").alias("lessons"), sketch
    )
    sketches_df.write.mode("overwrite").parquet(path)
    return lessons.sparkSession.read.schema(sketches_df.schema).parquet(path)


def estimate_distinct_typists(
    sketches: DataFrame, start_date: str, end_date: str
) -> int:
    """Estimate the number of distinct typists active from `start_date` to `end_date`, inclusive."""
    in_range_df = sketches.filter(col("date").between(start_date, end_date))
    return in_range_df.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[0]


def active_typists(
    sketches: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """For each active date, estimate distinct typists over trailing `window_sizes`-day windows."""
    day_offset = col("age")
    exploded_df = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
    )
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {n}, sketch, NULL))) AS typists_{n}d"
        )
        for n in window_sizes
    )
    return (
        exploded_df.groupBy(from_epoch_day(to_epoch_day() + day_offset).alias("date"))
        .agg(F.max(when(day_offset == 0, col("lessons"))).alias("lessons"), *estimates)
        .filter("lessons IS NOT NULL")
    )
