"""Model latency as the product of a typist effect (pace) and a key effect (difficulty).

Raw means underestimate the difficulty of rare keys, which are mostly typed by skilled typists.
Fitting typist and key effects jointly on log latency corrects for this selection bias.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, expr, log, when

from keycadence.functions.stamps import filter_valid_dates, to_epoch_day
from keycadence.functions.text import filter_valid_keys
from keycadence.models.evaluation import BacktestResult, evaluate_backtest
from keycadence.operators.effects import fit_item_effects
from keycadence.operators.joins import null_safe_join
from keycadence.workspace import stage

_REGULARIZATION = 1.0
# A key typed in this many lessons gets a weight of 0.5 in the typist's pace estimate.
_HALF_WEIGHT_LESSONS = 5
# Weight of the typist's arithmetic mean in the estimate based on their own history.
_ARITHMETIC_MEAN_WEIGHT = 0.2
# The weight of that history halves after this many idle days and is near zero after twice as many.
_HALF_WEIGHT_DAYS = 90
_UNCERTAINTY_LESSONS = 0.3


def _filter_timed_keys(keystats: DataFrame) -> DataFrame:
    return filter_valid_keys(keystats).filter("time_to_type_ms > 0")


def _fit_key_effects(latencies_df: DataFrame) -> tuple[float, DataFrame]:
    """Return the global mean log latency (`level`) and each key's statistics and fitted effect."""
    global_mean = latencies_df.agg(avg("level")).first()[0] or 0.0
    centred_log_latency = col("level") - global_mean
    observations_df = latencies_df.select("user_id", "key", centred_log_latency).toDF(
        "group", "item", "value"
    )
    effects_df = fit_item_effects(observations_df, _REGULARIZATION).withColumnRenamed(
        "item", "key"
    )
    raw_stats_df = latencies_df.groupBy("key").agg(
        count("*").alias("typists"),
        exp(avg(centred_log_latency)).alias("raw_factor"),
        avg("latency").alias("key_baseline"),
    )
    return global_mean, raw_stats_df.join(effects_df, "key")


def key_difficulty(keystats: DataFrame) -> DataFrame:
    """Estimate relative key latency, observed (`raw_factor`) and typist-adjusted (`difficulty`).

    Both are multipliers on the overall geometric mean latency, so values above 1 are slower.
    """
    grouped = _filter_timed_keys(keystats).groupBy("user_id", "key")
    latencies_df = stage(grouped.agg(avg("time_to_type_ms").alias("latency")))
    _, key_effects_df = _fit_key_effects(
        latencies_df.withColumn("level", log("latency"))
    )
    return key_effects_df.select(
        "key", "typists", "raw_factor", exp("effect").alias("difficulty")
    )


def predict_new_key_latency(keystats: DataFrame, cutoff: str) -> BacktestResult:
    """Predict each typist's latency on the keys they first type on or after `cutoff`.

    The model is fitted on mean log latencies, which are robust to pauses, and blended with the
    baselines in log space. Predictions for typists with few lessons or a long break shrink towards
    the key baseline. The baselines are the typist's mean over previously typed keys and the key's
    mean across typists.
    """
    is_train = col("date") < cutoff
    latency = col("time_to_type_ms")
    typist_keys_df = stage(
        filter_valid_dates(_filter_timed_keys(keystats))
        .groupBy("user_id", "key")
        .agg(
            avg(when(is_train, latency)).alias("latency"),
            avg(when(~is_train, latency)).alias("actual_latency"),
            avg(when(is_train, log(latency))).alias("level"),
            F.max(when(is_train, to_epoch_day())).alias("last_day"),
            count_if(is_train).alias("lessons"),
        )
    )
    train_df = typist_keys_df.filter("latency IS NOT NULL")
    global_mean, key_effects_df = _fit_key_effects(train_df)
    key_effects_df = stage(key_effects_df)
    weight = col("lessons") / (col("lessons") + _HALF_WEIGHT_LESSONS)
    typist_effect = F.sum(weight * (col("level") - global_mean - col("effect"))) / (
        F.sum(weight) + 1
    )
    idle_days = (date.fromisoformat(cutoff) - date(1970, 1, 1)).days - F.max("last_day")
    recency_weight = F.pow(0.5, (idle_days / _HALF_WEIGHT_DAYS) ** 2)
    # Latencies within a lesson are correlated, so the sample size is counted in lessons, not keys.
    history_weight = (
        recency_weight * F.max("lessons") / (F.max("lessons") + _UNCERTAINTY_LESSONS)
    )
    typist_effects_df = (
        null_safe_join(train_df, key_effects_df, ["key"])
        .groupBy("user_id")
        .agg(
            typist_effect.alias("pace"),
            history_weight.alias("trust"),
            avg("latency").alias("typist_baseline"),
        )
    )
    test_df = null_safe_join(
        typist_keys_df.filter("latency IS NULL"), key_effects_df, ["key"], "inner"
    )
    fitted = global_mean + col("pace") + col("effect")
    typist_estimate = fitted + _ARITHMETIC_MEAN_WEIGHT * (
        log("typist_baseline") - fitted
    )
    blended_estimate = col("trust") * typist_estimate + (1 - col("trust")) * log(
        "key_baseline"
    )
    predicted_latency = exp(blended_estimate).alias("predicted_latency")
    predictions_df = test_df.join(typist_effects_df, "user_id").select(
        "user_id",
        "key",
        "actual_latency",
        "typist_baseline",
        "key_baseline",
        predicted_latency,
    )
    return evaluate_backtest(
        predictions_df,
        "mean absolute log error of the new-key latency",
        model=expr("avg(abs(ln(predicted_latency / actual_latency)))"),
        typist_mean=expr("avg(abs(ln(typist_baseline / actual_latency)))"),
        key_mean=expr("avg(abs(ln(key_baseline / actual_latency)))"),
    )
