"""Exact quantiles and ranks without collecting a group's values in a single task.

Spark's `percentile` keeps all distinct values of a group in memory. Here values are pre-aggregated
into counts before the shuffle, and cumulative counts are computed block by block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from keycadence.functions.measures import exact_sum
from keycadence.operators.ordered import (
    agg_preceding,
    agg_over_group,
    with_running_aggregates,
)
from keycadence.workspace import stage


def cumulative_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with `count`, rows `below` and `group_size`."""
    counts = stage(
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    aggregates = {
        "below": agg_preceding("sum", "count"),
        "group_size": agg_over_group("sum", "count"),
    }
    return with_running_aggregates(counts, group_cols, [value_col], **aggregates)


def interpolated_quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a `cumulative_distribution` into a linearly interpolated quantile."""
    rank = (col("group_size") - 1) * fraction
    lower = F.max(when(col("below") <= floor(rank), col(value_col)))
    upper = F.max(when(col("below") <= ceil(rank), col(value_col)))
    weight = F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return `group_size` and the named interpolated quantiles per group with non-null values."""
    quantiles = (
        interpolated_quantile(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    )
    group_size = F.max("group_size").alias("group_size")
    return (
        cumulative_distribution(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(group_size, *quantiles)
    )


def weighted_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Return a weighted `cumulative_distribution` of low-cardinality integers, e.g. latency in ms.

    Each row counts `weight` times. Groups are aggregated to one row per distinct value before the
    window is applied, so partition size depends on the value range rather than the row count.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy(*group_cols, value_col).agg(exact_sum(weight).alias("count"))
    return counts.withColumns(
        {
            "below": F.sum("count").over(running_window) - col("count"),
            "group_size": F.sum("count").over(full_window),
        }
    )


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a `cumulative_distribution` into a nearest-rank percentile.

    The result is the smallest value with at least `percent` percent of the rows at or below it.
    """
    meets_threshold = (col("below") + col("count")) * 100.0 >= col(
        "group_size"
    ) * float(percent)
    return F.min(when(meets_threshold, col(value_col)))
