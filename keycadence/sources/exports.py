"""Parse JSON exports. Each export is an array of lessons, and each lesson has a key histogram.

Each file is a single row, parsed by Spark's JSON reader within one task, so files are validated
and loaded as a unit without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    when,
    xxhash64,
)

from keycadence.functions.measures import array_sum
from keycadence.functions.text import code_point_to_char
from keycadence.operators.projection import with_columns_no_pushdown
from keycadence.sources.uploads import repartition_files

STATUS_OK = "ok"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON reader only accepts integer literals for bigint fields. However, it accepts any value
# as a string and "NaN" as a double, so those fields are read as variants and validated separately.
_EXPORTED_LESSON_TYPE = """struct<
    timeStamp: variant, layout: variant, textType: variant,
    length: bigint, time: bigint, errors: bigint, speed: variant,
    histogram: array<struct<
        codePoint: variant, hitCount: bigint, missCount: bigint, timeToType: bigint>>>"""

_TYPE_CHECK_SQL = """forall(_exported, lesson ->
    lesson IS NOT NULL
    AND forall(array(lesson.timeStamp, lesson.layout, lesson.textType),
               text -> text IS NULL OR schema_of_variant(text) IN ('STRING', 'VOID'))
    AND (lesson.speed IS NULL
         OR schema_of_variant(lesson.speed) RLIKE '^(BIGINT|DECIMAL|DOUBLE|VOID)')
    AND (lesson.histogram IS NULL OR forall(lesson.histogram, entry -> entry IS NOT NULL)))"""

_NESTED_LESSONS_SQL = """transform(_exported, lesson -> struct(
    CAST(lesson.timeStamp AS string) AS time_stamp,
    CAST(lesson.layout AS string) AS layout,
    CAST(lesson.textType AS string) AS text_type,
    lesson.length AS length,
    lesson.time AS time_ms,
    lesson.errors AS errors,
    nullif(nullif(CAST(lesson.speed AS double), double('inf')), double('-inf')) AS speed,
    transform(lesson.histogram, entry -> struct(
        CASE WHEN schema_of_variant(entry.codePoint) = 'BIGINT'
             THEN CAST(entry.codePoint AS bigint) END AS code_point,
        entry.hitCount AS hit_count,
        entry.missCount AS miss_count,
        entry.timeToType AS time_to_type_ms)) AS histogram))"""

_LESSON_SUMMARIES_SQL = """transform(_exported, lesson -> struct(
    CAST(lesson.timeStamp AS string) AS time_stamp, array_size(lesson.histogram) AS entries))"""


def _sentinel() -> Column:
    """Return a sentinel value that does not occur in the body.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect this,
    the body is wrapped in an array alongside the sentinel. The body is exactly one JSON value if
    the sentinel is parsed at the expected position.
    """
    return xxhash64("body")


def _is_single_json_value() -> Column:
    sentinel = _sentinel().cast("string")
    document = concat(lit("["), "body", lit(","), sentinel, lit("]"))
    values = from_json(document, "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(values, 2, 2).eqNullSafe(array(sentinel))


def _with_exported_lessons(exports_df: DataFrame) -> DataFrame:
    """Add an `_exported` column with the raw parsed lessons, or null if the body fails to parse."""
    sentinel_json = concat(lit('[{"length":'), _sentinel().cast("string"), lit("}]"))
    # Variants reject objects with duplicate keys, so rename object- or array-valued code points
    # to a field that is not in the schema.
    body = regexp_replace("body", r'"codePoint"(?=\s*:\s*[\[{])', '"nested"')
    document = concat(
        lit('{"parts":['), concat_ws(",", sentinel_json, body, sentinel_json), lit("]}")
    )
    parsed = from_json(
        document,
        f"parts array<array<{_EXPORTED_LESSON_TYPE}>>, refused string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "refused"},
    )
    parts = col("_parsed.parts")
    has_start_sentinel, has_end_sentinel = (
        get(get(parts, index), 0)["length"] == _sentinel() for index in (0, 2)
    )
    is_valid = (
        isnull("_parsed.refused")
        & (array_size(parts) == 3)
        & has_start_sentinel
        & has_end_sentinel
    )
    return exports_df.withColumn("_parsed", parsed).withColumn(
        "_exported", when(is_valid, parts[1])
    )


def _read(exports_df: DataFrame, lessons_sql: str) -> DataFrame:
    validity = (
        when(isnull("body"), "missing")
        .when(expr(_TYPE_CHECK_SQL), STATUS_OK)
        .when(~_is_single_json_value(), "malformed")
        .when(~col("body").rlike(r"\A\s*\["), "not_array")
        .otherwise("mistyped")
    )
    validated_df = _with_exported_lessons(repartition_files(exports_df)).withColumn(
        "_validity", validity
    )
    lessons = when(col("_validity") == STATUS_OK, expr(lessons_sql))
    parsed_df = with_columns_no_pushdown(
        validated_df, validity=col("_validity"), lessons=lessons
    )
    return parsed_df.drop("body", "_parsed", "_exported", "_validity")


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Parse each export's `body` into `validity` and `lessons` (null unless `validity` is `ok`).

    The other `validity` values are `missing`, `malformed` (not exactly one strict JSON value),
    `not_array` and `mistyped`. Missing, null and unknown fields are allowed. Non-integer code
    points and speeds that overflow a double become null without invalidating the file.
    """
    return _read(exports_df, _NESTED_LESSONS_SQL)


def parse_export_summaries(exports_df: DataFrame) -> DataFrame:
    """Parse only each lesson's `time_stamp` and `entries` count. Cheaper than `parse_exports`."""
    return _read(exports_df, _LESSON_SUMMARIES_SQL)


def summarize_exports(exports_df: DataFrame) -> DataFrame:
    """Return each export's `status` and, if valid, its lesson and entry counts and latest timestamp."""
    return parse_export_summaries(exports_df).select(
        "export_id",
        "user_id",
        col("validity").alias("status"),
        array_size("lessons").cast("bigint").alias("lessons"),
        array_sum(col("lessons.entries")).alias("entries"),
        array_max("lessons.time_stamp").alias("last_stamp"),
    )


def explode_lessons(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per nested lesson, with `user_id`, `extra_cols` and its position in the file."""
    exploded_df = parsed_df.select(
        "user_id", *extra_cols, posexplode("lessons").alias("index", "lesson")
    )
    return exploded_df.selectExpr(
        "user_id", *extra_cols, "index + 1L AS lesson_no", "lesson.*"
    )


def explode_key_rows(lessons_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode nested lessons into one key row per histogram entry, with its position in the histogram.

    Entries whose code point is not a valid character are kept with a null `key_char`.
    """
    passthrough_cols = ["user_id", "time_stamp", *extra_cols]
    exploded_df = lessons_df.select(
        *passthrough_cols, posexplode("histogram").alias("index", "entry")
    )
    entries_df = exploded_df.selectExpr(
        *passthrough_cols, "index + 1L AS entry_no", "entry.*"
    )
    return entries_df.withColumn("key_char", code_point_to_char())
