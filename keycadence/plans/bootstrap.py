"""Backfill typists' historical data from CSV files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline, lit, when

from keycadence.functions.measures import length_of, total
from keycadence.sources.history import KEYSTATS_CSV, LESSONS_CSV, parse_history
from keycadence.sources.store import Store
from keycadence.workspace import stage

log = logging.getLogger(__name__)


class BootstrapResult(NamedTuple):
    """Per-file `status`, `problem` and `rows_loaded`, and the row count added to each raw table."""

    files: DataFrame
    lesson_rows: int
    key_rows: int


def _parse_history_files(files: DataFrame) -> DataFrame:
    lessons = parse_history(files, LESSONS_CSV).withColumnRenamed("records", "lessons")
    keystats = parse_history(files, KEYSTATS_CSV).withColumnRenamed(
        "records", "keystats"
    )
    unknown_files = files.filter(
        ~col("file_name").isin(LESSONS_CSV.file_name, KEYSTATS_CSV.file_name)
    )
    unknown_files = unknown_files.drop("body").withColumn(
        "problem", lit("unknown_file")
    )
    known_files = lessons.unionByName(keystats, allowMissingColumns=True)
    row_count = length_of(col("lessons")) + length_of(col("keystats"))
    return known_files.unionByName(unknown_files, allowMissingColumns=True).withColumn(
        "rows", row_count
    )


def validate_history(files: DataFrame) -> DataFrame:
    """Return each history file's rejection reason, if any, and how many records it would load."""
    return _parse_history_files(files).selectExpr(
        "file_id", "user_id", "file_name", "problem", "rows AS records"
    )


def load_history(store: Store, files: DataFrame) -> BootstrapResult:
    """Append the records of all valid files to the raw tables in a single batch.

    A rejected file does not block the others. Records are not deduplicated, so a file submitted
    twice is loaded twice; use `upkeep.deduplicate` to remove the duplicates.
    """
    parsed = stage(_parse_history_files(files))
    file_filters = (
        col("file_name") == csv_format.file_name
        for csv_format in (LESSONS_CSV, KEYSTATS_CSV)
    )
    counts = (total(when(file_filter, col("rows"))) for file_filter in file_filters)
    lesson_rows, key_rows, rejected_count = parsed.agg(
        *counts, count("problem")
    ).first()
    if lesson_rows or key_rows:
        lessons = parsed.select("user_id", inline("lessons"))
        store.append(lessons, parsed.select("user_id", inline("keystats")))
    log.info(
        "loaded %d lessons, %d key rows; rejected %d files",
        lesson_rows,
        key_rows,
        rejected_count,
    )
    report = parsed.selectExpr(
        "file_id",
        "user_id",
        "file_name",
        "IF(problem IS NULL, 'loaded', 'rejected') AS status",
        "problem",
        "rows AS rows_loaded",
    )
    return BootstrapResult(report, lesson_rows, key_rows)
