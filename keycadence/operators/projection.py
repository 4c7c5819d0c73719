"""Projections for expensive expressions, such as parsing an entire file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters reference them.

    Predicate pushdown copies a projected expression into the filter. Spark cannot push a filter
    below the generator that produces its inputs, so a single-row generator serves as a barrier.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))
