"""Per-key attempts, misses and latency, weakness scores, and weak-key rankings.

Key rows are aggregated to one row per typist and key before any sorting or ranking, so window
partitions are bounded by the number of distinct keys, not by practice volume. `by` names the
columns that identify a typist; with `by=()` all rows are treated as one typist.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile,
    row_number,
    when,
)

from keycadence.functions import measures
from keycadence.functions.measures import clip, sum_columns
from keycadence.functions.stamps import parse_timestamp, format_timestamp
from keycadence.functions.text import filter_valid_keys
from keycadence.operators.ordered import repartition_by_group, top_n_per_group
from keycadence.schemas import KEY_MEASURES, KEY_TOTALS, TYPIST_KEY

MIN_ATTEMPTS = 200
TOP_N = 20


@dataclass(frozen=True)
class Scoring:
    """Weakness score settings: component weights, latency percentile and rarity threshold."""

    miss_weight: float = 0.6
    latency_weight: float = 0.3
    rarity_weight: float = 0.1
    latency_percentile: float = 0.95
    rare_below: int = 200


DEFAULT_SCORING = Scoring()


def counts() -> list[Column]:
    """Return the aggregate expressions that compute `KEY_TOTALS` for a group of key rows."""
    return [
        measures.total_keystrokes().alias("attempts_sum"),
        measures.exact_sum("miss_count").alias("errors_sum"),
        *measures.latency_totals(),
    ]


def key_counts(keystats: DataFrame, by: Sequence[str] = TYPIST_KEY) -> DataFrame:
    """Aggregate `KEY_TOTALS` per typist and key. These are the only inputs needed for scoring."""
    return filter_valid_keys(keystats).groupBy(*by, "key").agg(*counts())


def key_totals(keystats: DataFrame, by: Sequence[str] = TYPIST_KEY) -> DataFrame:
    """Return `key_counts` plus the maximum timestamp and `ttke`.

    `ttke` is the minimum latency over lessons with a miss.

    Taking the maximum of a string column would force a sort aggregate over all key rows instead of
    a hash aggregate. Valid timestamps are therefore parsed and compared first, and the few
    malformed ones are compared as strings in a second aggregation.
    """
    parsed_df = filter_valid_keys(keystats).withColumn("instant", parse_timestamp())
    is_malformed = isnull("instant") & isnotnull("time_stamp")
    malformed_ts = when(is_malformed, col("time_stamp")).otherwise("")
    partial_df = parsed_df.groupBy(
        *by, "key", is_malformed.alias("is_odd"), malformed_ts.alias("odd_stamp")
    ).agg(
        *counts(),
        F.max("instant").alias("instant"),
        F.min(measures.latency_if_missed()).alias("ttke"),
    )
    last_ts = when(col("is_odd"), col("odd_stamp")).otherwise(
        format_timestamp("instant")
    )
    # Repartition by typist so this merge and the scoring that usually follows share one shuffle.
    return merge_key_totals(
        repartition_by_group(partial_df.withColumn("last_timestamp", last_ts), by), by
    )


def merge_key_totals(
    totals: DataFrame, by: Sequence[str] = TYPIST_KEY, also: Sequence[Column] = ()
) -> DataFrame:
    """Merge `key_totals` computed from disjoint rows, with any extra aggregates in `also`."""
    min_max_aggs = (
        F.max("last_timestamp").alias("last_timestamp"),
        F.min("ttke").alias("ttke"),
    )
    return totals.groupBy(*by, "key").agg(
        *sum_columns(*KEY_TOTALS), *min_max_aggs, *also
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Add `attempts`, `errors`, `avg_latency` and `miss_rate` to rows of `KEY_TOTALS`.

    A count that overflows 64 bits becomes null without affecting other rows.
    """
    return totals.withColumns(
        {
            "attempts": measures.try_cast_bigint("attempts_sum"),
            "errors": measures.try_cast_bigint("errors_sum"),
            "avg_latency": measures.mean_from_totals("latency"),
            "miss_rate": measures.miss_rate(col("errors_sum"), col("attempts_sum")),
        }
    )


def with_scores(
    keys: DataFrame, by: Sequence[str] = TYPIST_KEY, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Add `weak_score` and its components, given attempts, miss rate and mean latency per key.

    Latency is normalized by a high percentile of the typist's own key latencies. Missing latencies
    are imputed with the typist's median; a typist with no latencies at all gets null scores.
    """
    typist_window = Window.partitionBy(*by)
    percentile_latency = percentile("scored_latency", scoring.latency_percentile).over(
        typist_window
    )
    latency_scale = when(col("p95_latency") > 0, col("p95_latency")).otherwise(1.0)
    is_common = col("attempts") >= scoring.rare_below
    score_components = {
        "imputed": isnull("avg_latency"),
        "miss_part": scoring.miss_weight * clip(col("miss_rate")),
        "latency_part": scoring.latency_weight
        * clip(col("scored_latency") / latency_scale),
        "rarity_part": when(is_common, 0.0).otherwise(scoring.rarity_weight),
    }
    return (
        keys.withColumn(
            "median_latency", percentile("avg_latency", 0.5).over(typist_window)
        )
        .withColumn("scored_latency", coalesce("avg_latency", "median_latency"))
        .withColumn("p95_latency", percentile_latency)
        .withColumns(score_components)
        .withColumn("weak_score", expr("miss_part + latency_part + rarity_part"))
    )


def scored_keys(keystats: DataFrame, by: Sequence[str] = TYPIST_KEY) -> DataFrame:
    """Return counts, rates and score per key. Unlike `key_metrics`, this reads no timestamps."""
    return with_scores(with_rates(key_counts(keystats, by)), by)


def key_metrics(
    keystats: DataFrame,
    by: Sequence[str] = TYPIST_KEY,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Build the key report: one row per typist and key, in code point order within each typist."""
    scored_df = with_scores(with_rates(key_totals(keystats, by)), by, scoring)
    return scored_df.select(*by, "key", *KEY_MEASURES).sortWithinPartitions(*by, "key")


def _weak_score_ordering() -> list[Column]:
    return [desc_nulls_last("weak_score"), asc("key")]


def weak_keys(
    keys: DataFrame,
    by: Sequence[str] = TYPIST_KEY,
    min_attempts: int = MIN_ATTEMPTS,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return each typist's `top_n` weakest keys with at least `min_attempts`, adding `weak_rank`.

    `min_attempts` does not affect the scores. The result is empty if the input has no `weak_score`
    column.
    """
    if "weak_score" not in keys.columns:
        keys = keys.withColumn("weak_score", lit(None).cast("double")).limit(0)
    eligible_df = keys.filter(col("attempts") >= min_attempts)
    ranked_df = top_n_per_group(
        eligible_df, by, _weak_score_ordering(), top_n, "weak_rank"
    )
    return ranked_df.select(
        *by, "weak_rank", *(name for name in keys.columns if name not in by)
    )


def pooled_key_metrics(
    keystats: DataFrame, min_attempts: int = MIN_ATTEMPTS, top_n: int = TOP_N
) -> DataFrame:
    """Build the key report across all typists, with `typists` and the weakest keys' `weak_rank`."""
    pooled_df = merge_key_totals(
        key_totals(keystats), by=(), also=[count("*").alias("typists")]
    )
    is_eligible = coalesce(col("attempts") >= min_attempts, lit(False))
    rank = row_number().over(
        Window.orderBy(is_eligible.desc(), *_weak_score_ordering())
    )
    ranked_df = with_scores(with_rates(pooled_df), by=()).withColumn(
        "place", rank.cast("bigint")
    )
    weak_rank = when(is_eligible & (col("place") <= top_n), col("place"))
    return ranked_df.select(
        "key", *KEY_MEASURES, "typists", weak_rank.alias("weak_rank")
    )
