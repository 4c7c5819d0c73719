"""Key latency percentiles, which show the spread that the mean alone does not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit

from keycadence.functions.measures import total
from keycadence.functions.stamps import has_valid_date, extract_month
from keycadence.functions.text import filter_valid_keys
from keycadence.operators.quantiles import discrete_percentile, weighted_distribution

_LATENCY_COLUMN = "time_to_type_ms"


def key_latency_percentiles(keystats: DataFrame) -> DataFrame:
    """Compute the hit-weighted mean, median and 95th-percentile latency per typist and key.

    Rows with no hits or without a positive latency are excluded.
    """
    valid_df = filter_valid_keys(keystats).filter(
        f"hit_count > 0 AND {_LATENCY_COLUMN} > 0"
    )
    histogram_df = weighted_distribution(
        valid_df, ["user_id", "key"], _LATENCY_COLUMN, col("hit_count")
    )
    weighted_sum = F.sum(col(_LATENCY_COLUMN).cast("double") * col("count"))
    return histogram_df.groupBy("user_id", "key").agg(
        total("count").alias("hits"),
        (weighted_sum / F.sum("count")).alias("weighted_latency"),
        *(
            discrete_percentile(_LATENCY_COLUMN, percent).alias(f"p{percent}_latency")
            for percent in (50, 95)
        ),
    )


def key_latency_quantiles(keystats: DataFrame) -> DataFrame:
    """Compute latency quantiles per key across all typists, by month and overall (period `all`).

    The quantiles come from a histogram of integer milliseconds. Like a sketch, it is compact and
    mergeable across months, but it adds no approximation error.
    """
    valid_df = filter_valid_keys(keystats).filter(
        isnotnull(_LATENCY_COLUMN) & has_valid_date()
    )
    monthly_df = valid_df.groupBy(
        "key", extract_month().alias("month"), _LATENCY_COLUMN
    ).count()
    periods_df = monthly_df.withColumn("period", explode(array("month", lit("all"))))
    histogram_df = weighted_distribution(
        periods_df, ["key", "period"], _LATENCY_COLUMN, col("count")
    )
    quantiles = (
        discrete_percentile(_LATENCY_COLUMN, p).alias(f"p{p}_latency")
        for p in (50, 95, 99)
    )
    return histogram_df.groupBy("key", "period").agg(
        total("count").alias("entries"), *quantiles
    )
