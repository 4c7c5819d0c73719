"""Schemas of all tables and reports, as ordered mappings of column name to SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

TYPIST_KEY = ("user_id",)
LESSON_KEY = ("user_id", "time_stamp")
TYPIST_DAY_KEY = ("user_id", "day")

# Type for partial sums, wide enough that summing 64-bit integers cannot overflow.
EXACT_DECIMAL = "decimal(38,0)"


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast `df` to the schema, filling missing columns with null and dropping extra ones."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the schema, which the optimizer prunes from any plan."""
    return conform_to_schema(spark.range(1), schema).filter("false")


LESSON = {
    "time_stamp": "string",
    "layout": "string",
    "text_type": "string",
    "length": "bigint",
    "time_ms": "bigint",
    "errors": "bigint",
    "speed": "double",
}
KEY_COUNTS = {
    "hit_count": "bigint",
    "miss_count": "bigint",
    "time_to_type_ms": "bigint",
}
HISTOGRAM_ENTRY = {"code_point": "bigint", **KEY_COUNTS}
NESTED_LESSON = {**LESSON, "histogram": f"array<struct<{to_ddl(HISTOGRAM_ENTRY)}>>"}
KEY_ROW = {
    "time_stamp": "string",
    "code_point": "bigint",
    "key_char": "string",
    **KEY_COUNTS,
}

LESSONS_RAW = {"id": "bigint", "user_id": "bigint", **LESSON}
KEYSTATS_RAW = {"id": "bigint", "user_id": "bigint", **KEY_ROW}
EXPORT_FILES = {
    "export_id": "bigint",
    "user_id": "bigint",
    "uploaded_at": "timestamp_ntz",
    "body": "string",
}
HISTORY_FILES = {
    "file_id": "bigint",
    "user_id": "bigint",
    "file_name": "string",
    "body": "string",
}
LESSON_FEED = {
    "message_id": "bigint",
    "user_id": "bigint",
    "received_at": "timestamp_ntz",
    **NESTED_LESSON,
}
KEY_DRILLS = {
    "drill_id": "bigint",
    "user_id": "bigint",
    "started_at": "timestamp_ntz",
    "key_char": "string",
    "drill_minutes": "bigint",
    "before_ms": "bigint",
    "after_ms": "bigint",
}
LAYOUT_KEYS = {
    "layout": "string",
    "code_point": "bigint",
    "hand": "string",
    "finger": "string",
    "key_row": "string",
}
INPUT_TABLES = {
    "lessons_raw": LESSONS_RAW,
    "keystats_raw": KEYSTATS_RAW,
    "export_files": EXPORT_FILES,
    "history_files": HISTORY_FILES,
    "lesson_feed": LESSON_FEED,
    "key_drills": KEY_DRILLS,
    "layout_keys": LAYOUT_KEYS,
}

DAY_MEASURES = {
    "num_lessons": "bigint",
    "total_chars": "bigint",
    "total_errors": "bigint",
    "avg_wpm": "double",
    "total_keystrokes": "bigint",
    "avg_latency": "double",
    "ttfe": "double",
    "error_rate": "double",
    "avg_accuracy": "double",
}
DAILY_REPORT = {
    "user_id": "bigint",
    "day": "string",
    "date": "string",
    **DAY_MEASURES,
    "rolling_7d_wpm": "double",
    "rolling_30d_wpm": "double",
    "rolling_7d_error_rate": "double",
    "rolling_30d_error_rate": "double",
    "rolling_7d_latency": "double",
}
KEY_MEASURES = {
    "attempts": "bigint",
    "errors": "bigint",
    "avg_latency": "double",
    "last_timestamp": "string",
    "ttke": "bigint",
    "miss_rate": "double",
    "weak_score": "double",
}
KEY_REPORT = {"user_id": "bigint", "key": "string", **KEY_MEASURES}
WEAK_KEYS_REPORT = {
    "user_id": "bigint",
    "weak_rank": "bigint",
    "key": "string",
    **KEY_MEASURES,
}

# Partial aggregates needed to update mean latency incrementally.
LATENCY_TOTALS = {"latency_sum": "double", "latency_count": "bigint"}
KEY_TOTALS = {
    "attempts_sum": EXACT_DECIMAL,
    "errors_sum": EXACT_DECIMAL,
    **LATENCY_TOTALS,
}
KEY_STATE = {**KEY_REPORT, **KEY_TOTALS}
DAY_TOTALS = {
    "num_lessons": "bigint",
    "total_chars": EXACT_DECIMAL,
    "total_errors": EXACT_DECIMAL,
    "wpm_sum": "double",
    "wpm_count": "bigint",
    "total_keystrokes": EXACT_DECIMAL,
    **LATENCY_TOTALS,
}
STAMP_TOTALS = {
    "user_id": "bigint",
    "day": "string",
    "time_stamp": "string",
    **DAY_TOTALS,
    "ttfe_lesson": "bigint",
}
HIGH_WATER_MARKS = {"user_id": "bigint", "mark": "string"}

DAILY_METRICS = {
    "user_id": "bigint",
    "date": "string",
    "total_keystrokes": "bigint",
    "avg_wpm": "double",
    "avg_accuracy": "double",
    "error_rate": "double",
    "avg_latency": "double",
    "ttfe": "double",
    "ttke": "double",
    "rolling_7d_wpm": "double",
    "rolling_30d_wpm": "double",
}
KEY_METRICS = {
    "user_id": "bigint",
    "key": "string",
    "attempts": "bigint",
    "errors": "bigint",
    "miss_rate": "double",
    "avg_latency": "double",
    "last_timestamp": "string",
}

IMPORT_LOG = {
    "export_id": "bigint",
    "user_id": "bigint",
    "mark": "string",
    "validity": "string",
    "status": "string",
    "total_lessons": "bigint",
    "new_lessons": "bigint",
    "new_key_rows": "bigint",
    "skipped_lessons": "bigint",
}
MERGE_LOG = {
    "user_id": "bigint",
    "time_stamp": "string",
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "action": "string",
}
