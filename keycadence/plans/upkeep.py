"""Raw table maintenance: deduplication, backfills and data quality checks."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from keycadence.functions.measures import length_of, array_sum
from keycadence.functions.stamps import MINUTE_MS, is_valid_timestamp
from keycadence.functions.text import has_key, code_point_to_char
from keycadence.metrics.audits import marks
from keycadence.operators.joins import only, salted_join, anti_join
from keycadence.operators.ordered import first_row_per_group
from keycadence.schemas import (
    KEY_COUNTS,
    LESSON_KEY,
    LESSONS_RAW,
    TYPIST_KEY,
    empty_dataframe,
)
from keycadence.sources.exports import explode_key_rows, explode_lessons, parse_exports
from keycadence.sources.store import Store
from keycadence.workspace import run_concurrently, stage


def _find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Return the (user_id, time_stamp) pairs that repeat; for key rows, with the same code point.

    Duplicates can only occur within these pairs. Aggregating code points into bitmasks shuffles a
    few rows per lesson instead of one per key.
    """
    code_point = "coalesce(code_point, 0)" if "code_point" in rows.columns else "0L"
    distinct_count = expr(
        f"bit_count(bit_or(shiftleft(1L, int({code_point} & 63))))"
    ).alias("points")
    buckets = rows.groupBy(*LESSON_KEY, expr(f"shiftright({code_point}, 6)"))
    candidates = buckets.agg(count("*").alias("rows"), distinct_count).filter(
        "rows > points"
    )
    return candidates.select(*LESSON_KEY).distinct()


def surplus_copies(rows: DataFrame) -> DataFrame:
    """Return exact duplicates (ignoring `id`), with the lowest `id` of each group as `kept_id`."""
    dedup_cols = [name for name in rows.columns if name != "id"]
    candidates = stage(
        salted_join(rows, stage(_find_duplicate_candidates(rows)), LESSON_KEY, "id")
    )
    min_ids = candidates.groupBy(*dedup_cols).agg(F.min("id").alias("kept_id"))
    matched = salted_join(candidates, min_ids, dedup_cols, "id", "left")
    return stage(matched.filter("id != kept_id").select("id", "user_id", "kept_id"))


def deduplicate(lessons: DataFrame, keystats: DataFrame, target: Store) -> DataFrame:
    """Write the deduplicated raw tables to a new store and return the removed duplicates."""
    tables = {"lessons_raw": lessons, "keystats_raw": keystats}
    results = run_concurrently(
        target.spark, *(partial(surplus_copies, df) for df in tables.values())
    )
    duplicates = dict(zip(tables, results, strict=True))
    deduplicated = (
        df.join(duplicates[name], "id", "left_anti") for name, df in tables.items()
    )
    target.fill_from(*deduplicated)
    labelled = (
        df.select(lit(name).alias("table_name"), "*") for name, df in duplicates.items()
    )
    return reduce(DataFrame.union, labelled)


def _latest_exported_lessons(exported_lessons: DataFrame) -> DataFrame:
    """Deduplicate lessons, keeping the first occurrence in the latest export that has each one."""
    return first_row_per_group(
        exported_lessons,
        LESSON_KEY,
        [desc("uploaded_at"), desc("export_id"), "lesson_no"],
    )


def backfill_late_lessons(store: Store, exports: DataFrame) -> DataFrame:
    """Append the exported lessons that imports skip because they are below the watermark.

    This unblocks typists whose watermark was advanced by clock skew or a malformed timestamp.
    Each lesson is backfilled once, with its key rows. Returns the backfilled lessons with their
    `export_id` and `key_rows` count.
    """
    stored = store.lessons()
    exported = explode_lessons(parse_exports(exports), "export_id", "uploaded_at")
    stored_keys = stored.select(*LESSON_KEY).distinct()
    missing = anti_join(exported.filter("time_stamp IS NOT NULL"), stored_keys)
    with_watermark = salted_join(
        stage(_latest_exported_lessons(missing)),
        marks(stored),
        TYPIST_KEY,
        "time_stamp",
    )
    late = stage(with_watermark.filter("time_stamp < mark"))
    if not late.isEmpty():
        store.append(late, explode_key_rows(late))
    return late.select(
        *LESSON_KEY, "export_id", length_of(col("histogram")).alias("key_rows")
    )


def backfill_key_rows(store: Store, exports: DataFrame) -> DataFrame:
    """Backfill key rows for stored lessons that have none, from the latest export that has them.

    Returns every such lesson with its source `export_id`, if any, and the restored row and hit
    counts.
    """
    lesson_keys = (
        store.lessons().filter("time_stamp IS NOT NULL").select(*LESSON_KEY).distinct()
    )
    keystat_keys = store.keystats().select(*LESSON_KEY).distinct()
    missing_keys = stage(anti_join(lesson_keys, keystat_keys))
    parsed = parse_exports(only(exports, missing_keys.select("user_id").distinct()))
    exported = explode_lessons(parsed, "export_id", "uploaded_at").filter(
        "size(histogram) > 0"
    )
    source_lessons = stage(_latest_exported_lessons(only(exported, missing_keys)))
    if not source_lessons.isEmpty():
        store.append(
            empty_dataframe(store.spark, LESSONS_RAW), explode_key_rows(source_lessons)
        )

    return missing_keys.join(source_lessons, list(LESSON_KEY), "left").select(
        *LESSON_KEY,
        "export_id",
        length_of(col("histogram")).alias("restored_rows"),
        coalesce(array_sum(col("histogram.hit_count")), lit(0)).alias("restored_hits"),
    )


def _common_quality_rules(numeric_cols: Sequence[str]) -> dict[str, Column]:
    return {
        "null_stamp": isnull("time_stamp"),
        "malformed_stamp": isnotnull("time_stamp") & ~is_valid_timestamp(),
        "missing_number": greatest(*map(isnull, numeric_cols)),
        "negative_number": least(*numeric_cols) < 0,
    }


def lesson_quality_rules() -> dict[str, Column]:
    """Map each data quality rule for lessons to its violation condition."""
    implied_speed = try_divide(col("length").cast("double") * MINUTE_MS, "time_ms")
    return {
        **_common_quality_rules(["length", "time_ms", "errors", "speed"]),
        "errors_over_length": col("errors") > col("length"),
        "speed_mismatch": (col("time_ms") > 0)
        & (F.abs(col("speed") - implied_speed) > 1),
    }


def key_row_quality_rules() -> dict[str, Column]:
    """Map each data quality rule for key rows to its violation condition."""
    char_mismatch = isnotnull("code_point") & ~col("key_char").eqNullSafe(
        code_point_to_char()
    )
    return {
        **_common_quality_rules(list(KEY_COUNTS)),
        "no_key": ~has_key(),
        "key_mismatch": has_key() & char_mismatch,
    }


def _check_table(
    name: str, rows: DataFrame, rules: Mapping[str, Column], folder: str
) -> DataFrame:
    violated_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    invalid_rows = rows.filter(greatest(*rules.values())).withColumn(
        "broken_rules", violated_rules
    )
    path = f"{folder}/{name}_quarantine"
    invalid_rows.write.mode("overwrite").parquet(path)

    violations = (
        rows.sparkSession.read.schema(invalid_rows.schema)
        .parquet(path)
        .select("id", "user_id", explode("broken_rules").alias("rule"))
        .groupBy("rule")
        .agg(
            count("*").alias("bad_rows"),
            count_distinct("user_id").alias("typists"),
            F.min("id").alias("first_id"),
        )
    )
    row_count = rows.agg(count("*").alias("checked_rows"))
    checks = row_count.withColumn("rule", explode(lit(list(rules))))
    report = checks.join(violations, "rule", "left").fillna(0, ["bad_rows", "typists"])
    return report.select(lit(name).alias("table_name"), "*")


def check_quality(
    lessons: DataFrame, keystats: DataFrame, quarantine_path: str
) -> DataFrame:
    """Count the violations of each rule and copy the invalid rows to a quarantine folder.

    Writes the tables `lessons_raw_quarantine` and `keystats_raw_quarantine`, which list the
    `broken_rules` of each row.
    """
    reports = run_concurrently(
        lessons.sparkSession,
        partial(
            _check_table,
            "lessons_raw",
            lessons,
            lesson_quality_rules(),
            quarantine_path,
        ),
        partial(
            _check_table,
            "keystats_raw",
            keystats,
            key_row_quality_rules(),
            quarantine_path,
        ),
    )
    return reduce(DataFrame.union, reports)
