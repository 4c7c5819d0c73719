"""Key-level queries: trends, keyboard breakdowns, peer comparisons and drill candidates."""

from pyspark.sql import DataFrame, SparkSession

from keycadence.metrics import drills, keyboard, latency, trends
from keycadence.sources.tables import Tables


def key_daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each typist's daily miss rate and latency per key, with rolling means."""
    return trends.key_daily_trends(Tables(spark, folder).keystats())


def weak_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end snapshots of each typist's weak keys, showing entries and rank changes."""
    return trends.weak_key_history(Tables(spark, folder).keystats())


def layout_weak_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 weakest keys of each layout, aggregated across its typists."""
    return keyboard.layout_weak_keys(*Tables(spark, folder).raw())


def finger_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each typist's load, miss rate and latency by hand, finger and keyboard row."""
    tables = Tables(spark, folder)
    return keyboard.finger_metrics(*tables.raw(), tables.read("layout_keys"))


def character_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare lowercase, uppercase, digit, symbol and whitespace metrics in one row per typist."""
    return keyboard.character_class_metrics(Tables(spark, folder).keystats())


def key_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each typist's latency percentiles per key, weighted by hits."""
    return latency.key_latency_percentiles(Tables(spark, folder).keystats())


def approx_key_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate latency quantiles per key across all typists, by month and overall."""
    return latency.key_latency_quantiles(Tables(spark, folder).keystats())


def stale_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that a typist has not typed in their last two weeks of practice."""
    return drills.stale_keys(Tables(spark, folder).keystats())


def key_peer_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each typist's keys against peers to distinguish personal weaknesses from hard keys."""
    return drills.key_peer_ranks(Tables(spark, folder).keystats())


def co_missed_key_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of keys that tend to be missed in the same lesson."""
    return drills.co_missed_key_pairs(Tables(spark, folder).keystats())


def frequent_weak_key_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of weak keys across typists."""
    return drills.frequent_weak_key_sets(Tables(spark, folder).keystats())
