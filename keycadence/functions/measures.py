"""Column expressions for typing metrics. Undefined results are null, never NaN or an error."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    call_function,
    coalesce,
    count,
    expr,
    lit,
    try_add,
    try_divide,
    when,
    zeroifnull,
)

from keycadence.schemas import EXACT_DECIMAL

CHARS_PER_WORD = 5.0

_SPLIT_BASE = 2**32


def wpm(speed_col: str = "speed") -> Column:
    """Convert characters per minute to words per minute."""
    return F.col(speed_col) / CHARS_PER_WORD


def exact_sum(*cols: Column | str) -> Column:
    """Sum integer columns as `EXACT_DECIMAL`, aggregating rows where all `cols` are non-null.

    Extreme values in a single upload must not fail the job with an overflow. Row-by-row decimal
    addition is slow, so the high and low 32 bits are summed separately and combined once per group.
    """
    operands = [F.col(col) if isinstance(col, str) else col for col in cols]
    high_sum = F.sum(
        reduce(add, (call_function("div", x, lit(_SPLIT_BASE)) for x in operands))
    )
    low_sum = F.sum(reduce(add, (x % _SPLIT_BASE for x in operands)))
    return (high_sum.cast("decimal(19, 0)") * _SPLIT_BASE + low_sum).cast(EXACT_DECIMAL)


def exact_sums(*col_names: str) -> list[Column]:
    """Return an `exact_sum` aggregate for each column, aliased to the column's name."""
    return [exact_sum(name).alias(name) for name in col_names]


def total_keystrokes() -> Column:
    """Aggregate hits plus misses with `exact_sum`, over keystats rows where both are non-null."""
    return exact_sum("hit_count", "miss_count")


def try_cast_bigint(value: Column | str) -> Column:
    """Cast an exact total to bigint for reporting, returning null on overflow."""
    return (F.col(value) if isinstance(value, str) else value).try_cast("bigint")


def latency_if_missed() -> Column:
    """Return a keystats row's latency if the key was missed in that lesson, otherwise null."""
    return when(F.col("miss_count") > 0, F.col("time_to_type_ms"))


def error_rate(errors: Column, chars: Column) -> Column:
    """Compute errors per character, treating null errors as 0. Null unless `chars` is positive."""
    return when(chars > 0, zeroifnull(errors.cast("double")) / chars)


def miss_rate(misses: Column, attempts: Column) -> Column:
    """Compute misses per attempt, or 0 with no attempts. Can exceed 1 if hit counts are missing."""
    return when(attempts > 0, misses.cast("double") / attempts).otherwise(0.0)


def clip(value: Column, lower: float = 0.0, upper: float = 1.0) -> Column:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def length_of(items: Column) -> Column:
    """Return the size of an array, or 0 for null, regardless of ANSI mode."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def array_sum(values: Column) -> Column:
    """Sum an integer array, skipping null elements. Return null for a null array or on overflow."""
    return aggregate(array_compact(values), lit(0).cast("bigint"), try_add)


def total(value: Column | str) -> Column:
    """Aggregate counts or totals into a bigint sum: 0 if there are no values, null on overflow."""
    decimal_value = (F.col(value) if isinstance(value, str) else value).cast(
        EXACT_DECIMAL
    )
    return try_cast_bigint(zeroifnull(F.sum(decimal_value)))


def lesson_error_rate() -> Column:
    """Aggregate the error rate of a group of lessons as total errors over total length."""
    return error_rate(
        *(F.sum(F.col(name).cast(EXACT_DECIMAL)) for name in ("errors", "length"))
    )


def latency_totals() -> list[Column]:
    """Return latency sum and count aggregates, so that means can be combined across groups."""
    return [
        F.sum(F.col("time_to_type_ms").cast("double")).alias("latency_sum"),
        count("time_to_type_ms").alias("latency_count"),
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in col_names]


def mean_from_totals(prefix: str) -> Column:
    """Compute the mean from the `<prefix>_sum` and `<prefix>_count` columns."""
    return try_divide(f"{prefix}_sum", f"{prefix}_count")
