"""Parse CSV history files. Each file has its own header and is accepted or rejected as a whole.

Spark's CSV source applies one column order to all files and cannot reject an individual file.
Instead, each file is a single row that is split and cast with built-in expressions in one task.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    col,
    concat,
    exists,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from keycadence import schemas
from keycadence.operators.projection import with_columns_no_pushdown


class HistoryFormat(NamedTuple):
    """A history file format: its file name, schema and column-to-header name overrides."""

    file_name: str
    schema: schemas.Schema
    renamed: Mapping[str, str]

    def header_name(self, column: str) -> str:
        """Return the CSV header name for a column."""
        return self.renamed.get(column, column)


LESSONS_CSV = HistoryFormat(
    "lessons.csv", schemas.LESSON, {"time_stamp": "timeStamp", "text_type": "textType"}
)
KEYSTATS_CSV = HistoryFormat(
    "keystats.csv",
    schemas.KEY_ROW,
    {
        "time_stamp": "timeStamp",
        "code_point": "codePoint",
        "key_char": "key",
        "hit_count": "hitCount",
        "miss_count": "missCount",
        "time_to_type_ms": "timeToType_ms",
    },
)

# RFC 4180 with LF or CRLF. Possessive quantifiers keep matching linear and avoid JVM stack overflows.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"

# Spreadsheets and DataFrame libraries write integers as 12.0 when the column has missing values.
_NUMBER_PATTERNS = {
    "bigint": r"\A([+-]?\d+)(?:\.0+)?\z",
    "double": r"\A([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\z",
}


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(quoted_fields, unquote)).otherwise(
        plain_fields
    )


def _get_field_text(fields: Column, column: str) -> Column:
    """Return a column's raw text, or null if the column is missing or the record is too short."""
    return get(fields, col(f"_index.{column}"))


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or invalid for that type."""
    if data_type == "string":
        return when(text != "", text)
    return when(
        text != "",
        regexp_extract(text, _NUMBER_PATTERNS[data_type], 1).try_cast(data_type),
    )


def _validation_error(file_format: HistoryFormat) -> Column:
    def has_type_error(fields: Column, record: Column) -> Column:
        type_errors = (
            (_get_field_text(fields, column) != "")
            & (
                record[column].isNull()
                | (F.abs(record[column].cast("double")) == float("inf"))
            )
            for column, data_type in file_format.schema.items()
            if data_type in _NUMBER_PATTERNS
        )
        return greatest(*type_errors)

    header = col("_header")
    allowed_headers = lit(
        [file_format.header_name(column) for column in file_format.schema]
    )
    return (
        when(
            col("_text").contains('"') & ~col("_text").rlike(_FILE_PATTERN),
            "unclosed_quote",
        )
        .when(header.isNull(), "no_header")
        .when(size(array_except(header, allowed_headers)) > 0, "unknown_column")
        .when(size(array_distinct(header)) < size(header), "repeated_column")
        .when(
            exists("_fields", lambda fields: size(fields) > size(header)), "long_record"
        )
        .when(
            array_contains(zip_with("_fields", "_records", has_type_error), True),
            "mistyped",
        )
    )


def parse_history(files_df: DataFrame, file_format: HistoryFormat) -> DataFrame:
    """Parse files of the given format, replacing `body` with typed `records` or a `problem` code.

    Columns are matched by header name. Missing columns, empty fields and missing trailing fields
    become null. A byte-order mark and empty lines are ignored, and text is never trimmed.
    """

    def build_record(fields: Column) -> Column:
        columns = file_format.schema.items()
        values = (
            _cast_field(_get_field_text(fields, name), data_type).alias(name)
            for name, data_type in columns
        )
        return struct(*values)

    lines = regexp_extract_all("_text", lit(_RECORD_PATTERN), 0)
    column_indexes = (
        (array_position("_header", file_format.header_name(column)) - 1)
        .cast("int")
        .alias(column)
        for column in file_format.schema
    )
    split_df = (
        files_df.filter(col("file_name") == file_format.file_name)
        .withColumn("_text", regexp_replace("body", r"\A\x{FEFF}", ""))
        .withColumn("_lines", transform(lines, _fields))
        .withColumn("_header", get("_lines", 0))
        .withColumn("_fields", F.filter("_lines", lambda _, index: index > 0))
    )
    indexed_df = with_columns_no_pushdown(split_df, _index=struct(*column_indexes))
    typed_df = indexed_df.withColumn("_records", transform("_fields", build_record))
    validated_df = typed_df.withColumn("_problem", _validation_error(file_format))
    records = when(isnull("_problem"), col("_records"))
    parsed_df = with_columns_no_pushdown(
        validated_df, problem=col("_problem"), records=records
    )
    return parsed_df.select("file_id", "user_id", "file_name", "problem", "records")


def parse_history_rows(files_df: DataFrame, file_format: HistoryFormat) -> DataFrame:
    """Return one typed row per record in valid files of this format, with `file_id` and `user_id`."""
    return parse_history(files_df, file_format).select(
        "file_id", "user_id", inline("records")
    )
