"""Key metrics grouped by keyboard layout, finger and character class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, min_by, when

from keycadence.functions.measures import miss_rate, total
from keycadence.functions.stamps import date_prefix
from keycadence.functions.text import (
    CHARACTER_CLASSES,
    character_class,
    normalize_label,
)
from keycadence.metrics import keys
from keycadence.operators.joins import JoinPartitioning, salted_join
from keycadence.schemas import LESSON_KEY
from keycadence.workspace import estimate_task_count

_RATE_COLUMNS = ("attempts", "errors", "avg_latency", "miss_rate")


def _deduplicate_lesson_layouts(lessons: DataFrame) -> DataFrame:
    """Keep one layout per user and timestamp, so duplicate lessons do not fan out key rows."""
    grouped = lessons.filter("time_stamp IS NOT NULL").groupBy(*LESSON_KEY)
    return grouped.agg(min_by("layout", "id").alias("layout"))


def _partition_by_practice_day(
    lessons: DataFrame, keystats: DataFrame
) -> JoinPartitioning:
    """Partition the join by user and day, keeping task size constant as the tables grow.

    A day's lessons share keys, so co-locating them lets their rows be pre-aggregated together.
    """
    partition_cols = [col("user_id").cast("string"), date_prefix()]
    return JoinPartitioning(
        estimate_task_count(lessons, keystats), partition_cols, lessons.count()
    )


def layout_weak_keys(lessons: DataFrame, keystats: DataFrame) -> DataFrame:
    """Return the weakest keys of each layout, across all of its users."""
    layouts = _deduplicate_lesson_layouts(lessons).filter("layout IS NOT NULL")
    partitioning = _partition_by_practice_day(lessons, keystats)
    with_layout = salted_join(
        keystats, layouts, LESSON_KEY, "id", placement=partitioning
    )
    scored = keys.scored_keys(with_layout, ["layout"])
    weakest_keys = keys.weak_keys(scored, ["layout"])
    return weakest_keys.select(
        "layout", "key", "weak_rank", *_RATE_COLUMNS, "weak_score"
    )


def finger_metrics(
    lessons: DataFrame, keystats: DataFrame, layout_keys: DataFrame
) -> DataFrame:
    """Compute each user's load, miss rate and latency by hand, finger and row of the lesson layout.

    Key rows with no matching lesson or no known position are grouped under nulls. `layout_keys` is
    broadcast so that each task aggregates per position rather than per layout and key.
    """
    layouts = _deduplicate_lesson_layouts(lessons).withColumn(
        "layout", normalize_label("layout")
    )
    partitioning = _partition_by_practice_day(lessons, keystats)
    with_layout = salted_join(
        keystats, layouts, LESSON_KEY, "id", "left", placement=partitioning
    )
    with_position = with_layout.join(
        broadcast(layout_keys), ["layout", "code_point"], "left"
    )
    group_cols = ("user_id", "hand", "finger", "key_row")
    totals = with_position.groupBy(*group_cols).agg(
        count("*").alias("entries"), *keys.counts()
    )
    metric_cols = ("entries", "attempts", "errors", "miss_rate", "avg_latency")
    return keys.with_rates(totals).select(*group_cols, *metric_cols)


def character_class_metrics(keystats: DataFrame) -> DataFrame:
    """Return one wide row per user, with the attempts and miss rate of each character class."""
    agg_exprs = []
    for name in CHARACTER_CLASSES:
        in_class = col("class") == name
        attempts, errors = (
            when(in_class, col(c)) for c in ("attempts_sum", "errors_sum")
        )
        rate = miss_rate(F.sum(errors), F.sum(attempts))
        agg_exprs += [
            total(attempts).alias(f"{name}_attempts"),
            rate.alias(f"{name}_miss_rate"),
        ]
    classified = keys.key_counts(keystats).withColumn("class", character_class())
    return classified.groupBy("user_id").agg(*agg_exprs)
