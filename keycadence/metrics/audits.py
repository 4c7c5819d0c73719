"""Read-only audits of the raw tables: import watermarks, skipped lessons and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    min_by,
    struct,
    when,
)

from keycadence.functions.measures import exact_sum, total
from keycadence.functions.stamps import is_valid_timestamp
from keycadence.operators.joins import salted_join, anti_join
from keycadence.schemas import LESSON_KEY, TYPIST_KEY
from keycadence.sources.exports import parse_export_summaries
from keycadence.workspace import stage


def marks(lessons: DataFrame) -> DataFrame:
    """Return each user's high watermark (`mark`): the maximum timestamp string, valid or not."""
    return lessons.groupBy("user_id").agg(F.max("time_stamp").alias("mark"))


def audit_watermarks(lessons: DataFrame, run_date: str) -> DataFrame:
    """Return each user's watermark and whether a bad timestamp has advanced it, blocking imports.

    `sound_mark` is the watermark computed from only the valid timestamps before `run_date`.
    """
    timestamp = col("time_stamp")
    user_stats = lessons.groupBy("user_id").agg(
        F.max(timestamp).alias("mark"),
        F.max(when(is_valid_timestamp() & (timestamp < run_date), timestamp)).alias(
            "sound_mark"
        ),
        count("*").alias("lessons"),
        count_if(timestamp.isNull()).alias("unstamped"),
    )
    state = (
        when(isnull("mark"), "none")
        .when(~is_valid_timestamp("mark"), "malformed")
        .when(col("mark") >= run_date, "future")
        .otherwise("ok")
    )
    return user_stats.select(
        "user_id", "mark", "sound_mark", state.alias("state"), "lessons", "unstamped"
    )


def find_skipped_lessons(exports: DataFrame, lessons: DataFrame) -> DataFrame:
    """Find exported lessons that were never stored and that imports skip as below the watermark."""
    timestamps = explode("lessons.time_stamp").alias("time_stamp")
    exported = (
        parse_export_summaries(exports)
        .select("user_id", "export_id", "uploaded_at", timestamps)
        .filter("time_stamp IS NOT NULL")
        .groupBy(*LESSON_KEY, "export_id", "uploaded_at")
        .count()
        .groupBy(*LESSON_KEY)
        .agg(
            count("*").alias("exports"),
            F.sum("count").alias("copies"),
            min_by("export_id", struct("uploaded_at", "export_id")).alias(
                "first_export_id"
            ),
        )
    )
    missing = stage(anti_join(exported, lessons.select(*LESSON_KEY).distinct()))
    skipped = salted_join(missing, marks(lessons), TYPIST_KEY, "time_stamp").filter(
        "time_stamp < mark"
    )
    return skipped.select(*LESSON_KEY, "mark", "exports", "copies", "first_export_id")


def compare_table_totals(
    lessons: DataFrame, keystats: DataFrame, *by: Column | str
) -> DataFrame:
    """Return row counts and totals of both raw tables per user and `by`, with 0 where missing."""
    lesson_totals = lessons.groupBy("user_id", *by).agg(
        count("*").alias("lesson_rows"),
        exact_sum("length").alias("chars"),
        exact_sum("errors").alias("errors"),
    )
    key_totals = keystats.groupBy("user_id", *by).agg(
        count("*").alias("key_rows"),
        exact_sum("hit_count").alias("hits"),
        exact_sum("miss_count").alias("misses"),
    )
    metric_cols = ("lesson_rows", "key_rows", "chars", "errors", "hits", "misses")
    combined = lesson_totals.unionByName(key_totals, allowMissingColumns=True)
    group_cols = [name for name in combined.columns if name not in metric_cols]
    return combined.groupBy(*group_cols).agg(
        *(total(name).alias(name) for name in metric_cols)
    )


def reconcile(lessons: DataFrame, keystats: DataFrame) -> DataFrame:
    """Reconcile lessons with key rows per user and timestamp, reporting the first failed check."""
    status = (
        when(col("lesson_rows") == 0, "no_lesson")
        .when(col("key_rows") == 0, "no_key_rows")
        .when(col("chars") != col("hits"), "chars_differ")
        .when(col("errors") != col("misses"), "errors_differ")
        .otherwise("match")
    )
    return compare_table_totals(lessons, keystats, "time_stamp").withColumn(
        "status", status
    )
