"""Store maintenance jobs: merges, upserts, backfills, data quality checks and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keycadence.metrics import audits
from keycadence.operators.joins import null_safe_join
from keycadence.plans import state, syncing, upkeep
from keycadence.schemas import DAILY_REPORT, KEY_MEASURES, LESSON_KEY
from keycadence.sources import archive
from keycadence.sources.tables import Tables, create_scratch_store
from keycadence.workspace import scratch_folder, stage

_TYPIST_TOTALS_SQL = """
WITH both_tables AS (
    SELECT user_id, time_stamp, 1 AS lesson_row, 0 AS key_row, errors, NULL AS miss_count
    FROM lessons_raw
    UNION ALL
    SELECT user_id, time_stamp, 0, 1, NULL, miss_count FROM keystats_raw
), stamps AS (
    SELECT user_id, time_stamp, sum(lesson_row) AS lesson_rows, sum(key_row) AS key_rows,
           sum(CAST(errors AS decimal(20))) AS errors,
           sum(CAST(miss_count AS decimal(20))) AS misses
    FROM both_tables GROUP BY user_id, time_stamp
)
SELECT user_id, sum(lesson_rows) AS lesson_rows, sum(key_rows) AS key_rows,
       try_cast(zeroifnull(sum(errors)) AS bigint) AS errors,
       try_cast(zeroifnull(sum(misses)) AS bigint) AS misses,
       sum(IF(lesson_rows = 0 OR time_stamp IS NULL, key_rows, 0)) AS orphan_key_rows,
       max(IF(lesson_rows > 0, time_stamp, NULL)) AS mark
FROM stamps GROUP BY user_id
"""


def late_lesson_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into both raw tables and return store totals by typist and timestamp."""
    tables = Tables(spark, folder)
    store = tables.working_copy()
    merge_log = syncing.merge_lessons(store, tables.read("lesson_feed"))
    totals = audits.compare_table_totals(
        store.lessons(), store.keystats(), "time_stamp"
    )
    with_actions = null_safe_join(totals, merge_log, LESSON_KEY).fillna(
        {"action": "kept"}
    )
    total_cols = ("lesson_rows", "key_rows", "errors", "misses")
    return with_actions.select(*LESSON_KEY, "action", "message_id", *total_cols)


def store_sql_access(spark: SparkSession, folder: str) -> DataFrame:
    """Query per-typist totals through the store's SQL views after load, merge and compaction."""
    tables = Tables(spark, folder)
    store = tables.working_copy().register_views()

    def snapshot_totals(stage_name: str) -> DataFrame:
        return stage(
            spark.sql(_TYPIST_TOTALS_SQL).select(lit(stage_name).alias("stage"), "*")
        )

    loaded = snapshot_totals("loaded")
    syncing.merge_lessons(store, tables.read("lesson_feed"))
    merged = snapshot_totals("merged")
    store.compact()
    return loaded.union(merged).union(snapshot_totals("compacted"))


def daily_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Append new lessons from the feed, upsert the stored daily report, and return it."""
    tables = Tables(spark, folder)
    store = tables.working_copy()
    state.rebuild_days(store)
    syncing.append_new_lessons(store, tables.read("lesson_feed"))
    actions = state.update_days(store)
    join_keys = ["user_id", "day"]
    report = null_safe_join(store.daily_state.read(), actions, join_keys).fillna(
        {"action": "carried"}
    )
    return report.select(
        *join_keys, "action", *(name for name in DAILY_REPORT if name not in join_keys)
    )


def key_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Append new lessons from the feed, upsert the stored key report, and return it."""
    tables = Tables(spark, folder)
    store = tables.working_copy()
    state.rebuild_keys(store)
    syncing.append_new_lessons(store, tables.read("lesson_feed"))
    actions = state.update_keys(store)
    report = null_safe_join(store.key_state.read(), actions, ["user_id", "key"]).fillna(
        {"action": "carried"}
    )
    return report.select("user_id", "action", "key", *KEY_MEASURES)


def raw_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Write both raw tables without exact duplicates and return the removed rows."""
    return upkeep.deduplicate(*Tables(spark, folder).raw(), create_scratch_store(spark))


def lost_keystats_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill key rows from exports for lessons that have none, and return those lessons."""
    tables = Tables(spark, folder)
    return upkeep.backfill_key_rows(tables.working_copy(), tables.read("export_files"))


def late_lesson_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill exported lessons that were never stored and are below the watermark."""
    tables = Tables(spark, folder)
    return upkeep.backfill_late_lessons(
        tables.working_copy(), tables.read("export_files")
    )


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each data quality rule and quarantine the invalid rows."""
    return upkeep.check_quality(
        *Tables(spark, folder).raw(), scratch_folder(spark, "quarantine")
    )


def lesson_key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile lessons with their key rows: missing on one side, mismatched or matching."""
    return audits.reconcile(*Tables(spark, folder).raw())


def nested_lesson_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stored lessons as nested JSON partitioned by month, and read them back."""
    location = scratch_folder(spark, "archive")
    nested = archive.nest_lessons(*Tables(spark, folder).raw())
    archive.write_archive(nested, location, compressed=True)
    return archive.read_archive(spark, location)
