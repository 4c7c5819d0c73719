"""Drill recommendations: keys that are stale, lag behind peers, or are often missed together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    size,
    sort_array,
    when,
)

from keycadence.functions.measures import total_keystrokes, try_cast_bigint
from keycadence.functions.stamps import from_epoch_day, to_epoch_day, has_valid_date
from keycadence.functions.text import filter_valid_keys
from keycadence.metrics import keys
from keycadence.operators.joins import null_safe_join, salted_join
from keycadence.operators.pairs import compute_pair_sums
from keycadence.operators.quantiles import (
    cumulative_distribution,
    interpolated_quantile,
)
from keycadence.schemas import LESSON_KEY
from keycadence.workspace import stage

# Maps each metric that users are compared on to its rank column and peer median column.
_PEER_METRIC_COLUMNS = {
    "miss_rate": ("miss_rank", "peer_miss_rate"),
    "avg_latency": ("latency_rank", "peer_latency"),
}


def stale_keys(keystats: DataFrame, min_idle_days: int = 14) -> DataFrame:
    """Find keys last practised at least `min_idle_days` before the user's latest practice day."""
    valid_df = filter_valid_keys(keystats).filter(has_valid_date())
    day = to_epoch_day("time_stamp")
    last_seen = valid_df.groupBy("user_id", "key").agg(
        try_cast_bigint(total_keystrokes()).alias("attempts"), F.max(day).alias("day")
    )
    recency_window = Window.partitionBy("user_id").orderBy(desc("day"))
    recency_cols = {
        "last_day": F.max("day").over(recency_window),
        "lessons_since": F.sum("count").over(recency_window) - col("count"),
    }
    daily_counts = (
        valid_df.select(*LESSON_KEY)
        .distinct()
        .groupBy("user_id", day.alias("day"))
        .count()
    )
    recency_df = daily_counts.withColumns(recency_cols).withColumn(
        "idle_days", expr("bigint(last_day - day)")
    )
    stale_days = recency_df.filter(col("idle_days") >= min_idle_days)
    return last_seen.join(stale_days, ["user_id", "day"]).select(
        "user_id",
        "key",
        "attempts",
        from_epoch_day("day").alias("last_date"),
        from_epoch_day("last_day").alias("typist_last_date"),
        "idle_days",
        "lessons_since",
    )


def key_peer_ranks(
    keystats: DataFrame, min_attempts: int = keys.MIN_ATTEMPTS
) -> DataFrame:
    """Rank users on each key among those with at least `min_attempts` attempts; ties share a rank.

    Nearly every user qualifies on the common keys, so ranks and medians are computed from
    distributed value counts instead of a skewed window partitioned by key.
    """
    user_keys = stage(
        keys.with_rates(keys.key_counts(keystats))
        .filter((col("attempts") >= min_attempts) & isnotnull("avg_latency"))
        .select("user_id", "key", "attempts", *_PEER_METRIC_COLUMNS)
    )
    unpivoted = user_keys.unpivot("key", list(_PEER_METRIC_COLUMNS), "measure", "value")
    distribution = stage(
        cumulative_distribution(unpivoted, ["key", "measure"], "value")
    )
    medians = (
        distribution.groupBy("key", col("group_size").alias("peers"))
        .pivot("measure", list(_PEER_METRIC_COLUMNS))
        .agg(interpolated_quantile("value", 0.5))
        .withColumnsRenamed(
            {
                metric: median_col
                for metric, (_, median_col) in _PEER_METRIC_COLUMNS.items()
            }
        )
    )
    ranked = salted_join(user_keys, medians, ["key"], "user_id", "left")
    for metric, (rank_col, _) in _PEER_METRIC_COLUMNS.items():
        ranks = distribution.filter(col("measure") == metric)
        ranks = ranks.selectExpr(
            "key", f"value AS {metric}", f"below + 1 AS {rank_col}"
        )
        ranked = null_safe_join(ranked, ranks, ["key", metric])
    rank_cols, median_cols = zip(*_PEER_METRIC_COLUMNS.values(), strict=True)
    return ranked.select(*user_keys.columns, "peers", *rank_cols, *median_cols)


def co_missed_key_pairs(keystats: DataFrame, min_lessons: int = 5) -> DataFrame:
    """Find pairs of keys missed together in at least `min_lessons` lessons, with their lift.

    Only lessons that contain both keys are counted, so rarity alone does not inflate the lift.
    """
    valid_df = filter_valid_keys(keystats).filter("time_stamp IS NOT NULL")
    # Keys with fewer than `min_lessons` misses cannot qualify. Pruning them also drops junk keys.
    miss_counts = valid_df.filter("miss_count > 0").groupBy("key").count()
    candidates = stage(miss_counts.filter(col("count") >= min_lessons).select("key"))
    missed_key = when(col("miss_count") > 0, col("key"))
    miss_flags = "concat(array_repeat(1D, size(missed)), array_repeat(0D, size(held) - size(missed)))"
    baskets = (
        salted_join(valid_df, candidates, ["key"], "id")
        .groupBy(*LESSON_KEY)
        .agg(collect_set("key").alias("held"), collect_set(missed_key).alias("missed"))
        .selectExpr("array_union(missed, held) AS items", f"{miss_flags} AS values")
    )
    return (
        compute_pair_sums(baskets)
        .filter((col("item_a") != col("item_b")) & (col("sum_ab") >= min_lessons))
        .selectExpr(
            "item_a AS key_a",
            "item_b AS key_b",
            "baskets AS lessons",
            "bigint(sum_a) AS missed_a",
            "bigint(sum_b) AS missed_b",
            "bigint(sum_ab) AS missed_both",
            "sum_ab * baskets / (sum_a * sum_b) AS lift",
        )
    )


def frequent_weak_key_sets(
    keystats: DataFrame,
    basket_size: int = 5,
    min_users: int = 2,
    min_support_pct: float = 1,
) -> DataFrame:
    """Find frequent itemsets among users' `basket_size` weakest keys.

    A basket of five has only 31 non-empty subsets, so a single aggregation can count them all.
    """
    weakest_keys = keys.weak_keys(keys.scored_keys(keystats), top_n=basket_size)
    basket = sort_array(collect_list("key")).alias("keys")
    baskets = stage(weakest_keys.groupBy("user_id").agg(basket))
    num_baskets = baskets.count()
    bitmasks = expr("explode(sequence(1, shiftleft(1, size(keys)) - 1))")
    subset = F.filter("keys", lambda _, index: bit_get("mask", index) == 1)
    user_count = col("typists")
    return (
        baskets.withColumn("mask", bitmasks)
        .groupBy(subset.alias("key_set"))
        .agg(count("*").alias("typists"))
        .filter(
            (user_count >= min_users)
            & (user_count * 100 >= num_baskets * min_support_pct)
        )
        .select(
            "key_set",
            size("key_set").cast("bigint").alias("set_size"),
            "typists",
            (user_count / num_baskets).alias("support"),
        )
    )
