"""Churn prediction: estimate which recently active typists will stop practising."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    transform,
    when,
)

from keycadence.functions.stamps import filter_valid_dates, to_epoch_day
from keycadence.models.evaluation import BacktestResult, evaluate_backtest
from keycadence.workspace import stage

_CUTOFF_SPACING_DAYS = 14
_FEATURES = (
    "log_idle",
    "last_quarter",
    "last_half",
    "recent",
    "before_that",
    "overdue",
)


def _relevant_cutoffs(prediction_day: int, recent_days: int, horizon: int) -> Column:
    """Return `prediction_day` and the earlier cutoffs whose feature or label window has `day`."""
    days_to_last_cutoff = prediction_day - horizon - col("day")
    min_step = greatest(
        ceil((days_to_last_cutoff - 2 * recent_days) / _CUTOFF_SPACING_DAYS), lit(0)
    )
    max_step = greatest(
        floor((days_to_last_cutoff + horizon) / _CUTOFF_SPACING_DAYS), min_step
    )
    steps = sequence(min_step, max_step)
    train_cutoffs = transform(
        steps, lambda step: prediction_day - horizon - step * _CUTOFF_SPACING_DAYS
    )
    return array_append(train_cutoffs, lit(prediction_day).cast("bigint"))


def _build_examples(
    lessons: DataFrame, prediction_day: int, recent_days: int, horizon: int
) -> DataFrame:
    """Build features and a label for each cutoff and typist active in the prior `recent_days`."""
    activity_df = (
        filter_valid_dates(lessons)
        .select("user_id", to_epoch_day().alias("day"))
        .distinct()
    )
    age = col("cutoff") - col("day")

    def count_active_days(max_age: int, min_age: int = 1) -> Column:
        return count_if(age.between(min_age, max_age))

    idle_days = F.min(when(age > 0, age))
    smoothed_mean_gap = (F.max(age) - idle_days + horizon / 4) / count_active_days(
        2 * recent_days
    )
    return (
        activity_df.withColumn(
            "cutoff", explode(_relevant_cutoffs(prediction_day, recent_days, horizon))
        )
        .filter(age.between(1 - horizon, 2 * recent_days))
        .groupBy("user_id", "cutoff")
        .agg(
            idle_days.cast("bigint").alias("idle_days"),
            (F.min(age) > 0).alias("lapsed"),
            log(idle_days).alias("log_idle"),
            log1p(count_active_days(recent_days // 4)).alias("last_quarter"),
            log1p(count_active_days(recent_days // 2)).alias("last_half"),
            log1p(count_active_days(recent_days)).alias("recent"),
            log1p(count_active_days(2 * recent_days, recent_days + 1)).alias(
                "before_that"
            ),
            log1p(idle_days / when(idle_days > 0, smoothed_mean_gap)).alias("overdue"),
        )
        .filter(col("idle_days") <= recent_days)
    )


def _fit_lapse_model(train_df: DataFrame, horizon: int) -> Column:
    """Fit a logistic regression and return the lapse probability as a column expression.

    A prior with lapse odds of idle days to `horizon` is added as three pairs of weighted
    pseudo-observations. This keeps the fit well defined even if the training data lacks a class.
    """
    idle_days_df = train_df.sparkSession.range(1).select(
        explode(lit([1, 7, 56])).alias("idle")
    )
    prior_df = idle_days_df.select(
        "idle", explode(lit([True, False])).alias("lapsed")
    ).selectExpr(
        "lapsed",
        "ln(idle) AS log_idle",
        f"IF(lapsed, idle, {horizon}) / (idle + {horizon}) AS weight",
    )
    examples_df = (
        train_df.withColumn("weight", lit(1.0)).unionByName(prior_df, True).fillna(0)
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    labelled_df = assembler.transform(
        examples_df.withColumn("label", col("lapsed").cast("double"))
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5, weightCol="weight").fit(
        labelled_df
    )
    terms = (
        col(name) * float(coef)
        for name, coef in zip(_FEATURES, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_lapses(
    lessons: DataFrame, cutoff: str, recent_days: int = 56, horizon: int = 28
) -> BacktestResult:
    """Predict the probability that a typist is inactive for `horizon` days starting at `cutoff`.

    Only typists active in the `recent_days` before `cutoff` are scored. A logistic regression is
    trained on cutoffs spaced two weeks apart over the full history, using only labels known by
    `cutoff`. The baseline is the best constant prediction in hindsight.
    """
    prediction_day = (date.fromisoformat(cutoff) - date(1970, 1, 1)).days
    examples_df = stage(_build_examples(lessons, prediction_day, recent_days, horizon))
    probability = _fit_lapse_model(
        examples_df.filter(col("cutoff") < prediction_day), horizon
    )
    predictions_df = examples_df.filter(col("cutoff") == prediction_day).select(
        "user_id", "idle_days", "lapsed", probability.alias("lapse_probability")
    )
    return evaluate_backtest(
        predictions_df,
        "mean squared error of the lapse probability",
        model=expr("avg(pow(lapse_probability - int(lapsed), 2))"),
        best_constant=expr("var_pop(int(lapsed))"),
    )
