"""Build metric tables and reports from raw tables, and run the full import-to-publish pipeline."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from keycadence.metrics import daily, keys
from keycadence.metrics.keys import MIN_ATTEMPTS, TOP_N
from keycadence.operators.joins import only
from keycadence.plans import importing, state
from keycadence.plans.publishing import publish_changes, publish_weak_keys, diff_reports
from keycadence.schemas import KEY_REPORT
from keycadence.sources.outputs import Reports, ShardedOutput
from keycadence.sources.store import Store
from keycadence.workspace import run_concurrently, stage

log = logging.getLogger(__name__)


class BuildResult(NamedTuple):
    """Row counts of the built reports."""

    daily_rows: int
    key_rows: int


def read_stored_reports(
    store: Store,
    min_attempts: int = MIN_ATTEMPTS,
    top_n: int = TOP_N,
    among: DataFrame | None = None,
) -> Reports[DataFrame]:
    """Return the three reports as of the store's last build or update.

    If `among` is given, the reports are filtered to those typists and staged, so their shards are
    scanned only once however often the result is reused.
    """
    daily_report = store.daily_state.read(among=among)
    key_report = store.key_state.read(among=among).select(*KEY_REPORT)
    if among is not None:
        daily_report, key_report = run_concurrently(
            store.spark, partial(stage, daily_report), partial(stage, key_report)
        )
    return Reports(
        daily_report,
        key_report,
        keys.weak_keys(key_report, min_attempts=min_attempts, top_n=top_n),
    )


def _rebuild_reports(store: Store, reuse_totals: bool = False) -> None:
    run_concurrently(
        store.spark,
        partial(state.rebuild_days, store, reuse_totals),
        partial(state.rebuild_keys, store, reuse_totals),
    )


def _prepare_table_writes(
    store: Store, reports: Reports[DataFrame], typists: DataFrame | None = None
) -> list:
    targets = ((store.daily_metrics, reports.daily), (store.key_metrics, reports.key))
    if typists is None:
        return [partial(table.replace, df) for table, df in targets]
    return [partial(table.update, df, typists) for table, df in targets]


def build_metrics(
    store: Store,
    outputs: Reports[ShardedOutput],
    min_attempts: int = MIN_ATTEMPTS,
    top_n: int = TOP_N,
) -> BuildResult:
    """Recompute all metrics, overwrite both metric tables and write the three reports.

    The daily and key reports are materialized once, and all five outputs are written from them.
    """
    _rebuild_reports(store)
    reports = read_stored_reports(store, min_attempts, top_n)
    *_, daily_rows, key_rows = run_concurrently(
        store.spark,
        *_prepare_table_writes(store, reports),
        partial(outputs.daily.replace, reports.daily),
        partial(outputs.key.replace, reports.key),
        partial(publish_weak_keys, reports.weak, outputs.weak),
        reports.daily.count,
        reports.key.count,
    )
    log.info("built %d daily rows and %d key rows", daily_rows, key_rows)
    return BuildResult(daily_rows, key_rows)


def update_metrics(
    store: Store, typists: DataFrame | None = None
) -> Reports[DataFrame]:
    """Incrementally update both metric tables from the unprocessed raw batches.

    Pass `typists` if only those can have changed; only their shards are then read and rewritten.
    Returns the reports that the tables were written from.
    """
    run_concurrently(
        store.spark,
        partial(state.update_days, store),
        partial(state.update_keys, store),
    )
    reports = read_stored_reports(store, among=typists)
    run_concurrently(store.spark, *_prepare_table_writes(store, reports, typists))
    return reports


def run_full_refresh(
    store: Store,
    exports: DataFrame,
    outputs: Reports[ShardedOutput],
    min_attempts: int = MIN_ATTEMPTS,
    top_n: int = TOP_N,
) -> DataFrame:
    """Import the latest exports, rebuild the metrics, then publish the reports that changed.

    All reports are recomputed, but raw rows already aggregated in the store are not rescanned.
    If a step fails, later steps do not run. Returns `status` and `new_lessons` for each typist
    with an export or a change. The status is `failed` if the export was rejected, in which case
    the previous reports are retained, and otherwise `published` or `unchanged`.
    """
    import_results = importing.import_latest(store, exports)
    _rebuild_reports(store, reuse_totals=True)
    reports = read_stored_reports(store, min_attempts, top_n)
    run_concurrently(store.spark, *_prepare_table_writes(store, reports))

    is_rejected = col("status") == "rejected"
    failed_typists = import_results.filter(is_rejected).select("user_id")
    changed_typists = publish_changes(reports, outputs, withheld=failed_typists)
    results = import_results.join(
        changed_typists.withColumn("changed", lit(True)), "user_id", "full"
    )
    status = (
        when(is_rejected, "failed")
        .when(col("changed"), "published")
        .otherwise("unchanged")
    )
    return results.select("user_id", status.alias("status"), "new_lessons").fillna(
        0, "new_lessons"
    )


def preview_changes(
    lessons: DataFrame, keystats: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return the report rows that importing the latest exports would add, remove or change.

    Reports are computed only for typists with new lessons. Their stored rows are aggregated once,
    and both the before and after versions are derived from those totals.
    """
    plan = importing.plan_latest_import(exports, lessons)
    typists = stage(plan.filter("status = 'imported'").select("user_id"))
    new_lessons, new_keystats = importing.extract_new_rows(plan)
    group_cols = ["user_id", "is_new"]

    def build_versions(stored_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
        replicated = only(stored_totals, typists).withColumn(
            "is_new", explode(lit([False, True]))
        )
        return replicated.unionByName(new_totals.withColumn("is_new", lit(True)))

    def build_daily_versions() -> DataFrame:
        new_totals = daily.stamp_totals(new_lessons, new_keystats)
        stamp_totals = build_versions(
            daily.merge_stamp_totals(daily.stamp_totals(lessons, keystats)), new_totals
        )
        day_totals = daily.day_totals(
            daily.merge_stamp_totals(stamp_totals, group_cols), group_cols
        )
        return stage(
            daily.add_rolling_metrics(
                daily.derive_daily_metrics(day_totals, group_cols), group_cols
            )
        )

    def build_key_versions() -> DataFrame:
        totals = build_versions(
            keys.key_totals(keystats), keys.key_totals(new_keystats)
        )
        scored = keys.with_scores(
            keys.with_rates(keys.merge_key_totals(totals, group_cols)), group_cols
        )
        return stage(scored.select("is_new", *KEY_REPORT))

    versioned_reports = run_concurrently(
        lessons.sparkSession, build_daily_versions, build_key_versions
    )

    def select_version(is_new: bool) -> Reports[DataFrame]:
        daily_report, key_report = (
            df.filter(col("is_new") == is_new).drop("is_new")
            for df in versioned_reports
        )
        return Reports(daily_report, key_report, keys.weak_keys(key_report))

    return diff_reports(select_version(False), select_version(True))
