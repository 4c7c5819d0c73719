"""Sessionization over time spans, which avoids sorting individual events within each group.

Events in the same gap-sized time slot always belong to the same session. Pre-aggregating by slot
leaves at most one span per slot regardless of event volume, so only the spans need sorting.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from keycadence.functions.stamps import epoch_ms


def time_slot(timestamp_col: str, gap: timedelta) -> Column:
    """Return the index of the `gap`-sized time slot that contains a `timestamp_ntz`."""
    return floor(epoch_ms(col(timestamp_col)) / (gap / timedelta(milliseconds=1)))


def with_session_number(
    spans: DataFrame, group_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a 1-based `session_no` per group to spans bounded by `first_at` and `last_at`.

    A span starts a new session if it begins more than `gap` after all earlier spans have ended.
    """
    window = Window.partitionBy(*group_cols).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("first_at") - previous_end > gap, lit(True))
    flagged = spans.withColumn("_starts", is_session_start.cast("int"))
    return flagged.withColumn("session_no", F.sum("_starts").over(window)).drop(
        "_starts"
    )
