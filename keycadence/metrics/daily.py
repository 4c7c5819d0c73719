"""Daily speed, accuracy, keystrokes, latency and time to first error (TTFE), with rolling means.

Both raw tables are reduced to additive totals, first per timestamp and then per day. Each table is
therefore scanned once, no join is needed, and large accounts are pre-aggregated before the shuffle.
`by` lists the columns that identify a user; with `by=()` all rows are treated as a single user.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from keycadence.functions import measures
from keycadence.functions.measures import mean_from_totals, sum_columns
from keycadence.functions.stamps import extract_date, date_prefix
from keycadence.operators.ordered import repartition_by_group
from keycadence.schemas import DAY_MEASURES, DAY_TOTALS, EXACT_DECIMAL, TYPIST_KEY

# Maps each rolling column to the daily metric it averages and its window size in rows.
ROLLING_MEANS = {
    "rolling_7d_wpm": ("avg_wpm", 7),
    "rolling_30d_wpm": ("avg_wpm", 30),
    "rolling_7d_error_rate": ("error_rate", 7),
    "rolling_30d_error_rate": ("error_rate", 30),
    "rolling_7d_latency": ("avg_latency", 7),
}


def lesson_ttfe(keystats: DataFrame, by: Sequence[str] = TYPIST_KEY) -> DataFrame:
    """Compute the TTFE of each lesson with a miss: the minimum latency among its missed keys."""
    grouped_misses = keystats.filter(col("miss_count") > 0).groupBy(*by, "time_stamp")
    totals = grouped_misses.agg(
        F.min("time_to_type_ms").alias("ttfe_lesson"), count("*").alias("missed_rows")
    )
    return totals.select(
        *by, "time_stamp", date_prefix().alias("day"), "ttfe_lesson", "missed_rows"
    )


def lesson_totals(lessons: DataFrame, by: Sequence[str] = TYPIST_KEY) -> DataFrame:
    """Return each lesson's contribution to `DAY_TOTALS`."""
    return lessons.select(
        *by,
        "time_stamp",
        lit(1).cast("bigint").alias("num_lessons"),
        col("length").cast(EXACT_DECIMAL).alias("total_chars"),
        col("errors").cast(EXACT_DECIMAL).alias("total_errors"),
        measures.wpm().alias("wpm_sum"),
        isnotnull("speed").cast("bigint").alias("wpm_count"),
    )


def stamp_totals(
    lessons: DataFrame, keystats: DataFrame, by: Sequence[str] = TYPIST_KEY
) -> DataFrame:
    """Return partial `DAY_TOTALS` rows per timestamp, at most one of which has `ttfe_lesson`."""
    key_totals = keystats.groupBy(*by, "time_stamp").agg(
        measures.total_keystrokes().alias("total_keystrokes"),
        *measures.latency_totals(),
        F.min(measures.latency_if_missed()).alias("ttfe_lesson"),
    )
    return lesson_totals(lessons, by).unionByName(key_totals, allowMissingColumns=True)


def merge_stamp_totals(totals: DataFrame, by: Sequence[str] = TYPIST_KEY) -> DataFrame:
    """Merge `stamp_totals` that were computed from disjoint sets of rows."""
    min_ttfe = F.min("ttfe_lesson").alias("ttfe_lesson")
    return totals.groupBy(*by, "time_stamp").agg(*sum_columns(*DAY_TOTALS), min_ttfe)


def day_totals(totals: DataFrame, by: Sequence[str] = TYPIST_KEY) -> DataFrame:
    """Aggregate `stamp_totals` by `day`. Key rows with a null timestamp are excluded from TTFE."""
    ttfe = when(isnotnull("time_stamp"), col("ttfe_lesson").cast("double"))
    return totals.groupBy(*by, date_prefix().alias("day")).agg(
        *sum_columns(*DAY_TOTALS),
        F.sum(ttfe).alias("ttfe_sum"),
        count(ttfe).alias("ttfe_count"),
    )


def derive_daily_metrics(
    totals: DataFrame, keep_cols: Sequence[str] = TYPIST_KEY
) -> DataFrame:
    """Derive means and rates from `day_totals`. `date` is set only if `day` is a valid date.

    A total that overflows 64 bits becomes null, without affecting other rows.
    """
    error_rate = measures.error_rate(col("total_errors"), col("total_chars"))
    count_cols = ("total_chars", "total_errors", "total_keystrokes")
    derived_cols = {
        **{name: measures.try_cast_bigint(zeroifnull(name)) for name in count_cols},
        "date": extract_date("day"),
        "avg_wpm": mean_from_totals("wpm"),
        "avg_latency": mean_from_totals("latency"),
        "ttfe": mean_from_totals("ttfe"),
        "error_rate": error_rate,
        "avg_accuracy": 1.0 - error_rate,
    }
    return totals.withColumns(derived_cols).select(
        *keep_cols, "day", "date", *DAY_MEASURES
    )


def add_rolling_metrics(
    daily: DataFrame,
    by: Sequence[str] = TYPIST_KEY,
    means: Mapping[str, tuple[str, int]] = ROLLING_MEANS,
) -> DataFrame:
    """Add trailing means, ordered by `date`, to a DataFrame with one row per day.

    Windows span active days, not calendar days: a missing day does not count toward the window
    size, but a day with a null value does. Invalid dates sort last, ordered by their `day` string.
    """
    order_cols = [
        extract_date("date"),
        col("day" if "day" in daily.columns else "date"),
    ]
    window = Window.partitionBy(*by).orderBy(
        *(column.asc_nulls_last() for column in order_cols)
    )
    return daily.withColumns(
        {
            name: avg(metric).over(
                window.rowsBetween(1 - window_size, Window.currentRow)
            )
            for name, (metric, window_size) in means.items()
        }
    )


def build_daily_report(totals: DataFrame, by: Sequence[str] = TYPIST_KEY) -> DataFrame:
    """Build the daily report from `stamp_totals`, sorted by date within each user."""
    report = add_rolling_metrics(
        repartition_by_group(derive_daily_metrics(day_totals(totals, by), by), by), by
    )
    return report.sortWithinPartitions(
        *by, asc_nulls_last("date"), asc_nulls_last("day")
    )


def daily_metrics(
    lessons: DataFrame, keystats: DataFrame, by: Sequence[str] = TYPIST_KEY
) -> DataFrame:
    """Return one report row per user and day in either table, sorted by date within each user."""
    return build_daily_report(stamp_totals(lessons, keystats, by), by)


def pooled_daily_metrics(lessons: DataFrame, keystats: DataFrame) -> DataFrame:
    """Return the daily report across all users, with each day's active user count in `typists`."""
    pooled = (
        day_totals(stamp_totals(lessons, keystats))
        .groupBy("day")
        .agg(
            count("*").alias("typists"),
            *sum_columns(*DAY_TOTALS, "ttfe_sum", "ttfe_count"),
        )
    )
    daily = derive_daily_metrics(pooled, ["typists"]).select(
        "day", "date", "typists", *DAY_MEASURES
    )
    return add_rolling_metrics(daily, by=())
