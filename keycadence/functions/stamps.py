"""Parsing, validation and formatting of lesson timestamps.

Clients send timestamps as strings. The raw string identifies a lesson, so it is stored and compared
unchanged. A timestamp has a *valid date* if it starts with a real `yyyy-MM-dd` date, and is a
*valid timestamp* if it is a real UTC instant formatted exactly like `2024-03-09T07:05:00.000Z`.
Nothing in this module depends on the session time zone or ANSI mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    octet_length,
    rpad,
    substring,
    trunc,
    unix_date,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS

# Spark's casts validate digits and calendar dates, but also accept short fields, padding and time
# zones. These templates reject such input: `9` must be a digit, `_` is validated by the cast, and
# any other character must match literally.
_DATE_TEMPLATE = "____-__-_9"
_TIMESTAMP_TEMPLATE = "____-__-__T__:__:__.999Z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _parse_with_template(ts_col: str, template: str, data_type: str) -> Column:
    """Cast the timestamp's prefix to `data_type`; null unless it matches `template` and year >= 1.

    This runs on every keystats row, and single-byte comparisons cost a tenth as much as a regex.
    """
    binary_expr = f"CAST(`{ts_col}` AS binary)"
    conditions = [f"`{ts_col}` >= '0001'"]
    for position, symbol in enumerate(template, 1):
        byte_expr = f"substring({binary_expr}, {position}, 1)"
        if symbol == "9":
            conditions.append(
                f"{byte_expr} >= binary('0') AND {byte_expr} <= binary('9')"
            )
        elif symbol != "_":
            conditions.append(f"{byte_expr} = binary('{symbol}')")
    prefix = f"CAST(substring({binary_expr}, 1, {len(template.removesuffix('Z'))}) AS string)"
    return expr(
        f"CASE WHEN {' AND '.join(conditions)} THEN try_cast({prefix} AS {data_type}) END"
    )


def parse_timestamp(ts_col: str = "time_stamp") -> Column:
    """Parse a timestamp string into a UTC `timestamp_ntz`, returning null if it is invalid."""
    return when(
        octet_length(ts_col) == len(_TIMESTAMP_TEMPLATE),
        _parse_with_template(ts_col, _TIMESTAMP_TEMPLATE, "timestamp_ntz"),
    )


def format_timestamp(ts_col: str) -> Column:
    """Format a `timestamp_ntz` as an ISO 8601 UTC string with millisecond precision."""
    ts_string = col(ts_col).cast("string")
    milliseconds = rpad(substring(ts_string, 21, 3), 3, "0")
    date = substring(ts_string, 1, 10)
    time = substring(ts_string, 12, 8)
    return concat(date, lit("T"), time, lit("."), milliseconds, lit("Z"))


def epoch_ms(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to milliseconds since the Unix epoch."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(18, 3)") * 1000).cast("bigint")


def timestamp_from_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * microseconds


def is_valid_timestamp(ts_col: str = "time_stamp") -> Column:
    """Check whether the string is a valid timestamp in the required format; false for null."""
    return parse_timestamp(ts_col).isNotNull()


def has_valid_date(ts_col: str = "time_stamp") -> Column:
    """Check whether the timestamp string starts with a valid date; false for null."""
    return _parse_with_template(ts_col, _DATE_TEMPLATE, "date").isNotNull()


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose timestamp starts with a valid date, and add it as a `date` column."""
    return df.filter(has_valid_date()).withColumn("date", date_prefix())


def date_prefix(ts_col: str = "time_stamp") -> Column:
    """Return the first ten characters of the timestamp string without validating them."""
    return substring(ts_col, 1, 10)


def extract_date(ts_col: str = "time_stamp") -> Column:
    """Extract the date as a `yyyy-MM-dd` string, returning null if it is invalid."""
    return when(has_valid_date(ts_col), date_prefix(ts_col))


def extract_month(ts_col: str = "time_stamp") -> Column:
    """Extract `yyyy-MM` from a date, or from a timestamp string with a valid date."""
    return substring(ts_col, 1, 7)


def to_epoch_day(date_col: str = "date") -> Column:
    """Convert a string starting with a `yyyy-MM-dd` date to days since 1970-01-01."""
    return unix_date(date_prefix(date_col).try_cast("date"))


def from_epoch_day(epoch_day: Column | str) -> Column:
    """Convert days since 1970-01-01 to a `yyyy-MM-dd` string."""
    return date_from_unix_date(epoch_day).cast("string")


def period_start(date_col: str, grain: str) -> Column:
    """Truncate a date to the start of its `week` (Monday), `month` or `year`, as a string."""
    return trunc(col(date_col).try_cast("date"), grain).cast("string")
