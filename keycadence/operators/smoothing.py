"""Exponential smoothing for series of any length, parallelized within each series."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    when,
)

# Chunks are sized so that a value's weight decays by a factor of 1e-90 per chunk. After four chunks
# the weight underflows a double, so a longer lookback would not change the result.
_DECAY_PER_CHUNK = 1e-90
_LOOKBACK_CHUNKS = 4


def with_exponential_smoothing(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Add `s[1] = x[1]`, `s[n] = alpha * x[n] + (1 - alpha) * s[n - 1]` as `output_col`.

    `position_col` is the 1-based row number within each series. The recurrence unrolls to a
    weighted running sum, so each chunk is summed independently and carries a single value over to
    later chunks. `df` is scanned twice.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    decay = 1 - alpha
    chunk_size = math.ceil(math.log(_DECAY_PER_CHUNK) / math.log(decay))
    index = col(position_col) - 1
    decay_to_chunk_end = F.pow(lit(decay), chunk_size - 1 - index % chunk_size)
    weight = when(index == 0, 1.0).otherwise(alpha)
    terms = df.withColumns(
        {
            "_chunk": floor(index / chunk_size),
            "_term": weight * col(value_col) * decay_to_chunk_end,
        }
    )

    chunk_key = [*group_cols, "_chunk"]
    carryover = (
        terms.groupBy(*chunk_key)
        .agg(F.sum("_term").alias("_end"), count("*").alias("_rows"))
        .filter(col("_rows") == chunk_size)
        .withColumn("_ahead", explode(sequence(lit(1), lit(_LOOKBACK_CHUNKS))))
        .groupBy(*group_cols, (col("_chunk") + col("_ahead")).alias("_chunk"))
        .agg(
            F.sum(
                col("_end") * F.pow(lit(decay**chunk_size), col("_ahead") - 1)
            ).alias("_start")
        )
    )
    within_chunk_sum = (
        F.sum("_term").over(Window.partitionBy(*chunk_key).orderBy(position_col))
        / decay_to_chunk_end
    )
    decayed_carryover = coalesce("_start", lit(0.0)) * F.pow(
        lit(decay), index % chunk_size + 1
    )
    smoothed = terms.join(carryover, chunk_key, "left").withColumn(
        output_col, within_chunk_sum + decayed_carryover
    )
    return smoothed.drop("_chunk", "_term", "_start")
