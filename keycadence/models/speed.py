"""Typing speed models: long-term learning curves and a one-day-ahead forecast."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    percentile,
    regr_r2,
    regr_slope,
    row_number,
    sqrt,
    when,
)

from keycadence.functions.measures import clip, wpm
from keycadence.functions.stamps import filter_valid_dates
from keycadence.metrics.progress import number_lessons, filter_timed_lessons
from keycadence.models.evaluation import BacktestResult, evaluate_backtest
from keycadence.workspace import stage

_MIN_HISTORY_DAYS = 3
# Larger deviations from the recent median log speed indicate pasted text or bad data.
_MAX_DEVIATION = 0.25
# Ridge penalty per feature. Deviation features are a few hundredths; the other two are near 1.
_RIDGE_PENALTIES = {
    **dict.fromkeys(("last_3", "last_7", "last_20", "median_15", "best_7"), 0.1),
    **dict.fromkeys(("inexperience", "constant"), 5.0),
}


def fit_learning_curves(lessons: DataFrame, min_lessons: int = 10) -> DataFrame:
    """Fit `wpm = start_wpm * lesson_no ^ exponent` for each user by log-log least squares.

    `projected_wpm` is the fitted value at twice the current lesson count.
    """
    x, y = log("lesson_no"), log("wpm")
    has_variance = F.min("speed") < F.max("speed")
    exponent = when(has_variance, regr_slope(y, x)).otherwise(0.0)
    fits = (
        number_lessons(filter_timed_lessons(lessons))
        .groupBy("user_id")
        .agg(
            count("*").alias("lessons"),
            exponent.alias("exponent"),
            exp(avg(y) - exponent * avg(x)).alias("start_wpm"),
            when(has_variance, regr_r2(y, x)).alias("r_squared"),
        )
    )
    return fits.filter(col("lessons") >= min_lessons).selectExpr(
        "user_id",
        "lessons",
        "exponent",
        "start_wpm",
        "start_wpm * pow(lessons, exponent) AS current_wpm",
        "start_wpm * pow(2 * lessons, exponent) AS projected_wpm",
        "r_squared",
    )


def _build_daily_features(lessons: DataFrame) -> DataFrame:
    """Build one row per user and day, with an `anchor` log speed and features from prior days only."""
    lessons_by_day = filter_valid_dates(lessons.filter("speed > 0")).groupBy(
        "user_id", "date"
    )
    daily_stats = lessons_by_day.agg(
        avg(wpm()).alias("actual_wpm"),
        avg(log(wpm())).alias("level"),
        count("*").alias("lessons"),
    )
    date_window = Window.partitionBy("user_id").orderBy("date")

    def trailing_agg(num_days: int, agg_expr: Column) -> Column:
        return agg_expr.over(date_window.rowsBetween(-num_days, -1))

    def trailing_mean(num_days: int) -> Column:
        weighted_sum = F.sum(col("level") * col("lessons"))
        return trailing_agg(num_days, weighted_sum) / trailing_agg(
            num_days, F.sum("lessons")
        )

    def clipped_deviation(log_speed: Column) -> Column:
        return clip(log_speed - col("anchor"), -_MAX_DEVIATION, _MAX_DEVIATION)

    trailing_features = {
        "last_3": trailing_mean(3),
        "last_7": trailing_mean(7),
        "last_20": trailing_mean(20),
        "median_15": trailing_agg(15, percentile("level", 0.5)),
        "best_7": trailing_agg(7, F.max("level")),
    }
    context_cols = {
        "anchor": trailing_agg(7, percentile("level", 0.5)),
        "baseline_wpm": trailing_agg(7, avg("actual_wpm")),
        "earlier_days": row_number().over(date_window) - 1,
    }
    return (
        daily_stats.withColumns(trailing_features | context_cols)
        .filter(col("earlier_days") >= _MIN_HISTORY_DAYS)
        .withColumns({name: clipped_deviation(col(name)) for name in trailing_features})
        .withColumns(
            {
                "inexperience": 1 / sqrt("earlier_days"),
                "label": clipped_deviation(col("level")),
            }
        )
    )


def _fit_ridge_correction(train_df: DataFrame) -> Column:
    """Fit a ridge regression of the daily deviation from `anchor` and return its prediction column.

    Predictions shrink toward 0 when training data is scarce. Each penalty is added as an extra
    row, so its weight is independent of the training set size.
    """
    penalty_rows = train_df.sparkSession.createDataFrame(
        pa.table(
            list(np.diag(np.sqrt(list(_RIDGE_PENALTIES.values())))),
            list(_RIDGE_PENALTIES),
        )
    )
    augmented = train_df.select(*_RIDGE_PENALTIES, "label").union(
        penalty_rows.withColumn("label", lit(0.0))
    )
    assembler = VectorAssembler(inputCols=list(_RIDGE_PENALTIES), outputCol="features")
    model = LinearRegression(fitIntercept=False, solver="normal").fit(
        assembler.transform(augmented)
    )
    return sum(
        col(name) * float(coef)
        for name, coef in zip(_RIDGE_PENALTIES, model.coefficients, strict=True)
    )


def forecast_wpm(lessons: DataFrame, cutoff: str) -> BacktestResult:
    """Predict each user's speed one day ahead for every practice day from `cutoff` onward.

    The prediction starts from the median of the last seven practice days, which is robust to
    outliers. A global regression, trained on the days before `cutoff`, adjusts it for recent
    performance and the faster improvement of new users. The baseline is the seven-day rolling mean.
    """
    features = stage(_build_daily_features(lessons)).withColumn("constant", lit(1.0))
    predicted_log_wpm = col("anchor") + _fit_ridge_correction(
        features.filter(col("date") < cutoff)
    )
    predictions = features.filter(col("date") >= cutoff).select(
        "user_id",
        "date",
        "actual_wpm",
        "baseline_wpm",
        exp(predicted_log_wpm).alias("predicted_wpm"),
    )
    return evaluate_backtest(
        predictions,
        "mean absolute error of the speed forecast",
        model=expr("avg(abs(predicted_wpm - actual_wpm))"),
        rolling_mean=expr("avg(abs(baseline_wpm - actual_wpm))"),
    )
