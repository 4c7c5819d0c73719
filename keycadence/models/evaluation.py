"""Evaluate held-out predictions and compare their error with simple baselines."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, create_map, explode, lit

from keycadence.workspace import stage

log = logging.getLogger(__name__)


class BacktestResult(NamedTuple):
    """Predictions with their actual outcomes, and the error of `model` and of each baseline."""

    predictions: DataFrame
    measure: str
    errors: dict[str, float | None]

    def scorecard(self) -> DataFrame:
        """Return one row per `predictor`, with its `error` and the number of `cases` evaluated."""
        map_args = (lit(x) for item in self.errors.items() for x in item)
        error_map = create_map(*map_args).cast("map<string, double>")
        return self.predictions.agg(count("*").alias("cases")).select(
            lit(self.measure).alias("measure"),
            explode(error_map).alias("predictor", "error"),
            "cases",
        )


def evaluate_backtest(
    predictions: DataFrame, metric_name: str, **error_aggs: Column
) -> BacktestResult:
    """Materialize the predictions, evaluate the error aggregates on them and log the result."""
    predictions = stage(predictions)
    errors = (
        predictions.agg(*(agg.alias(name) for name, agg in error_aggs.items()))
        .first()
        .asDict()
    )
    log.info("%s: %s", metric_name, errors)
    return BacktestResult(predictions, metric_name, errors)
