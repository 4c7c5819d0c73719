"""Incrementally import JSON exports.

Every export repeats the typist's history, so only lessons after the typist's high-water mark are
imported. The mark is the maximum stored timestamp and is compared as a string. Without a mark,
every lesson is new; with one, lessons with a null timestamp are skipped and counted. Duplicates
within a single file are retained.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    transform,
    when,
)

from keycadence.functions.measures import length_of, array_sum, total
from keycadence.metrics.audits import marks
from keycadence.operators.joins import null_safe_join, bloom_inner_join, anti_join
from keycadence.operators.ordered import (
    agg_preceding,
    first_row_per_group,
    with_running_aggregates,
)
from keycadence.plans import state
from keycadence.schemas import IMPORT_LOG, TYPIST_KEY
from keycadence.sources.exports import (
    STATUS_OK,
    explode_key_rows,
    explode_lessons,
    parse_exports,
)
from keycadence.sources.store import Store
from keycadence.workspace import stage

log = logging.getLogger(__name__)


def _parse_and_trim_exports(exports: DataFrame) -> DataFrame:
    """Parse and count lessons, dropping those up to the high-water mark before any shuffle."""
    mark = col("mark")
    candidate_lessons = F.filter(
        "lessons", lambda lesson: ~(lesson["time_stamp"] <= mark).eqNullSafe(True)
    )
    columns = {"total_lessons": length_of(col("lessons")), "lessons": candidate_lessons}
    return parse_exports(exports).withColumns(columns)


def _filter_new_lessons(parsed: DataFrame) -> DataFrame:
    """Filter each parsed export to its new `lessons` and add the import log columns."""
    mark = col("mark")
    new_lessons = F.filter(
        "lessons", lambda lesson: mark.isNull() | (lesson["time_stamp"] > mark)
    )
    skipped = F.filter(
        "lessons.time_stamp", lambda timestamp: timestamp.isNull() & mark.isNotNull()
    )
    status = (
        when(col("validity") != STATUS_OK, "rejected")
        .when(col("new_lessons") == 0, "unchanged")
        .otherwise("imported")
    )
    counts = {
        "new_lessons": length_of(col("new")),
        "new_key_rows": coalesce(
            array_sum(transform("new.histogram", length_of)), lit(0)
        ),
        "skipped_lessons": length_of(skipped),
    }
    classified = (
        parsed.withColumn("new", new_lessons)
        .withColumns(counts)
        .withColumn("status", status)
    )
    return stage(classified.select(*IMPORT_LOG, col("new").alias("lessons")))


def get_latest_exports(exports: DataFrame, stored_lessons: DataFrame) -> DataFrame:
    """Return each typist's latest export and `mark`. Older bodies are dropped during the scan."""
    newest_first = [desc("uploaded_at"), desc("export_id")]
    latest = first_row_per_group(exports.drop("body"), TYPIST_KEY, newest_first)
    export_marks = latest.join(marks(stored_lessons), "user_id", "left").select(
        "export_id", "mark"
    )
    return bloom_inner_join(exports, stage(export_marks), ["export_id"])


def plan_latest_import(exports: DataFrame, stored_lessons: DataFrame) -> DataFrame:
    """Return the import plan (new lessons, status and counts) for each typist's latest export."""
    return _filter_new_lessons(
        _parse_and_trim_exports(get_latest_exports(exports, stored_lessons))
    )


def plan_sequential_import(exports: DataFrame, stored_marks: DataFrame) -> DataFrame:
    """Return a plan equivalent to importing the exports one at a time in upload order.

    `stored_marks` is a staged table of the `export_id`s to import, each with its typist's `mark`.
    An import advances the high-water mark to the export's latest timestamp, so each export's mark
    is a running maximum over the preceding exports and all exports can be processed in parallel.
    """
    parsed = _parse_and_trim_exports(
        bloom_inner_join(exports, stored_marks, ["export_id"])
    )
    parsed = stage(parsed.withColumn("last", array_max("lessons.time_stamp")))
    running_marks = with_running_aggregates(
        parsed.select("export_id", "user_id", "uploaded_at", "last"),
        TYPIST_KEY,
        ["uploaded_at", "export_id"],
        raised=agg_preceding("max", "last"),
    )
    joined = parsed.join(
        running_marks.select("export_id", "raised"), "export_id", "left"
    )
    return _filter_new_lessons(joined.withColumn("mark", greatest("mark", "raised")))


def extract_new_rows(plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lesson rows and key rows that an import plan adds."""
    lessons = explode_lessons(plan)
    return lessons, explode_key_rows(lessons)


def _summarize_import(plan: DataFrame) -> dict[str, int]:
    counts = plan.agg(
        count("*").alias("exports"),
        count_if(col("status") == "rejected").alias("rejected"),
        *(
            total(name).alias(name)
            for name in ("total_lessons", "new_lessons", "new_key_rows")
        ),
    ).first()
    log.info("importing %s", counts.asDict())
    return counts.asDict()


def import_latest(store: Store, exports: DataFrame) -> DataFrame:
    """Import each typist's latest export and return its high-water mark, status and counts.

    A rejected export does not block other typists. Nothing is written if there are no new lessons.
    """
    plan = plan_latest_import(exports, store.lessons())
    if _summarize_import(plan)["new_lessons"]:
        store.append(
            *extract_new_rows(plan), import_log=plan.filter("status = 'imported'")
        )
    return plan.drop("lessons")


def import_sequentially(store: Store, exports: DataFrame) -> DataFrame:
    """Import and log every export that is not yet in the store's import log.

    The log is written in the same batch as the lessons, so no export is ever imported twice.
    """
    incoming_exports = stage(exports.select("export_id", "user_id"), store.spark)
    typists = incoming_exports.select("user_id")
    pending_exports = anti_join(
        incoming_exports, store.log("import_log", among=typists).select("export_id")
    )
    stored_marks = null_safe_join(
        pending_exports, state.read_high_water_marks(store, typists), TYPIST_KEY
    )
    plan = plan_sequential_import(exports, stage(stored_marks.drop("user_id")))
    if _summarize_import(plan)["exports"]:
        store.append(*extract_new_rows(plan), import_log=plan)
    return plan.drop("lessons")
