"""Keep the store's reports, lesson totals and high-water marks in sync with its raw tables.

Each state table is versioned by the last raw batch it includes. An update reads only newer raw
batches and the shards they affect, so its cost is proportional to the new data, it can resume
after an interruption, and it never double-counts a lesson.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keycadence.functions.stamps import date_prefix
from keycadence.metrics import daily, keys
from keycadence.metrics.audits import marks
from keycadence.operators.joins import null_safe_join, anti_join
from keycadence.operators.ordered import repartition_by_group
from keycadence.schemas import LESSON_KEY, TYPIST_KEY, TYPIST_DAY_KEY
from keycadence.sources.batches import BatchTable, BatchKind
from keycadence.sources.store import Store
from keycadence.workspace import estimate_scan_bytes, stage


def _compute_stamp_totals(lessons: DataFrame, keystats: DataFrame) -> DataFrame:
    return daily.stamp_totals(lessons, keystats).withColumn("day", date_prefix())


def _with_rates_and_scores(totals: DataFrame) -> DataFrame:
    return keys.with_scores(keys.with_rates(totals))


def _classify_upserts(
    upserted: DataFrame, before: DataFrame, key: Sequence[str]
) -> DataFrame:
    existing = before.select(*key, lit("updated").alias("action"))
    return null_safe_join(upserted.select(*key), existing, key).fillna(
        {"action": "inserted"}
    )


def _needs_rebuild(store: Store, table: BatchTable) -> bool:
    """Return whether the table has no full batch, or its unprocessed raw batches were compacted."""
    pending_batches = store.batches_since(store.lessons_raw, table.last_batch())
    return (
        BatchKind.FULL not in table.batches().values()
        or BatchKind.FULL in pending_batches.values()
    )


def _rebuild_table(store: Store, table: BatchTable, df: DataFrame) -> None:
    """Rebuild a state table, estimating its size from the raw lessons.

    Every state table is within a small factor of that size.
    """
    table.rebuild(df, store.version(), size=2 * estimate_scan_bytes(store.lessons()))


def _get_replaced_lessons(store: Store, since_version: int) -> DataFrame | None:
    """Return the lesson keys replaced by merges after `since_version`, or None if there are none."""
    if (
        BatchKind.UPSERT
        not in store.batches_since(store.lessons_raw, since_version).values()
    ):
        return None
    replaced = store.lessons_raw.replaced_since(since_version, store.version())
    return None if replaced.isEmpty() else replaced


def _can_update_incrementally(store: Store, totals_table: BatchTable) -> bool:
    """Return whether the stored totals match the raw tables apart from newly appended rows."""
    if store.is_erasing() or _needs_rebuild(store, totals_table):
        return False
    return _get_replaced_lessons(store, totals_table.last_batch()) is None


def _upsert_new_stamp_totals(store: Store) -> None:
    if (state_version := store.stamp_state.last_batch()) < (
        raw_version := store.version()
    ):
        new_totals = _compute_stamp_totals(*store.written_since(state_version))
        store.stamp_state.upsert(
            new_totals,
            raw_version,
            replacing=_get_replaced_lessons(store, state_version),
        )


def _get_affected_days(store: Store, since_version: int) -> DataFrame:
    """Return the (`user_id`, `day`) pairs with raw rows written after `since_version`.

    Uses the lesson totals, which must be up to date, or the raw tables if the totals were rebuilt
    after that version.
    """
    table = store.stamp_state
    is_rebuilt = min(table.batches()) > since_version
    changed_rows = (
        store.touched_since(since_version)
        if is_rebuilt
        else table.written_since(since_version)
    )
    return changed_rows.select("user_id", date_prefix().alias("day")).distinct()


def _with_min_ttfe(totals: DataFrame) -> DataFrame:
    """Keep the minimum TTFE per lesson, as key rows split across batches yield one per batch."""
    ttfe_rows = totals.filter("ttfe_lesson IS NOT NULL")
    min_ttfe = daily.merge_stamp_totals(ttfe_rows).select(*LESSON_KEY, "ttfe_lesson")
    return totals.drop("ttfe_lesson").unionByName(min_ttfe, allowMissingColumns=True)


def _merge_key_state(stored_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    return keys.merge_key_totals(
        repartition_by_group(
            stored_totals.select(*new_totals.columns).union(new_totals), TYPIST_KEY
        )
    )


def read_high_water_marks(store: Store, typists: DataFrame) -> DataFrame:
    """Refresh the stored high-water marks and return those of the given typists.

    Compaction is the only write that can lower a mark.
    """
    table = store.mark_state
    raw_version = store.version()
    if _needs_rebuild(store, table):
        _rebuild_table(store, table, marks(store.lessons()))
    elif (state_version := table.last_batch()) < raw_version:
        new_marks = stage(
            marks(store.lessons_raw.written_since(state_version, raw_version))
        )
        combined_marks = table.read(among=new_marks.select("user_id")).union(new_marks)
        updated_marks = combined_marks.groupBy("user_id").agg(
            F.max("mark").alias("mark")
        )
        table.upsert(updated_marks, raw_version, replacing=new_marks)
    return table.read(among=typists)


def read_stored_stamps(store: Store, near: DataFrame) -> DataFrame:
    """Return the distinct stored lesson keys, covering at least the typist-days in `near`."""
    table = store.stamp_state
    lessons = store.lessons()
    if not _needs_rebuild(store, table):
        totals = table.read(
            among=near.select("user_id", date_prefix().alias("day")).distinct()
        )
        new_lessons = store.lessons_raw.written_since(
            table.last_batch(), store.version()
        )
        lessons = totals.filter("num_lessons > 0").unionByName(
            new_lessons, allowMissingColumns=True
        )
    return lessons.select(*LESSON_KEY).distinct()


def rebuild_days(store: Store, reuse_totals: bool = False) -> None:
    """Recompute per-lesson totals from the raw tables, then rebuild the daily report from them.

    With `reuse_totals`, raw rows whose stored totals are still valid are not rescanned.
    """
    table = store.stamp_state
    if reuse_totals and _can_update_incrementally(store, table):
        _upsert_new_stamp_totals(store)
        totals = _with_min_ttfe(table.read())
    else:
        _rebuild_table(
            store, table, _compute_stamp_totals(store.lessons(), store.keystats())
        )
        totals = table.read()
    _rebuild_table(store, store.daily_state, daily.build_daily_report(totals))


def rebuild_keys(store: Store, reuse_totals: bool = False) -> None:
    """Rebuild the key report from the raw key rows. See `rebuild_days` for `reuse_totals`."""
    table = store.key_state
    if reuse_totals and _can_update_incrementally(store, table):
        new_rows = store.keystats_raw.written_since(table.last_batch(), store.version())
        new_totals = keys.key_totals(new_rows)
        # Stage the stored totals because their table is about to be overwritten.
        totals = _merge_key_state(
            stage(table.read().select(*new_totals.columns)), new_totals
        )
    else:
        totals = keys.key_totals(store.keystats())
    _rebuild_table(store, table, _with_rates_and_scores(totals))


def update_days(store: Store) -> DataFrame:
    """Upsert the days whose raw rows changed, and later days whose rolling means depend on them.

    Changed days are re-aggregated from the stored lesson totals without rescanning old raw rows.
    Returns those days, each with its `action`: `inserted` or `updated`. If the report cannot be
    updated incrementally, it is fully rebuilt and the result is empty.
    """
    if _needs_rebuild(store, store.daily_state) or _needs_rebuild(
        store, store.stamp_state
    ):
        rebuild_days(store)
    state_version = store.daily_state.last_batch()
    raw_version = store.version()
    _upsert_new_stamp_totals(store)
    affected_days = stage(_get_affected_days(store, state_version))
    stored_days = store.daily_state.read(
        among=affected_days.select("user_id").distinct()
    )
    if state_version < raw_version:
        totals = daily.merge_stamp_totals(store.stamp_state.read(among=affected_days))
        recomputed_days = daily.derive_daily_metrics(daily.day_totals(totals))
        all_days = anti_join(stored_days, affected_days).unionByName(
            recomputed_days.withColumn("fresh", lit(1)), allowMissingColumns=True
        )
        # The rolling mean of the `fresh` flag is null exactly when no recomputed day is in the window.
        max_window_size = max(
            window_size for _, window_size in daily.ROLLING_MEANS.values()
        )
        means = {**daily.ROLLING_MEANS, "near_fresh": ("fresh", max_window_size)}
        rolling_metrics = daily.add_rolling_metrics(all_days, means=means)
        updates = stage(rolling_metrics.filter("near_fresh IS NOT NULL"))
        store.daily_state.upsert(updates, raw_version, replacing=updates)
    return _classify_upserts(affected_days, stored_days, TYPIST_DAY_KEY)


def update_keys(store: Store) -> DataFrame:
    """Merge new key rows into the stored totals and rescore all keys of the affected typists.

    Old key rows are rescanned only if lessons were replaced: a minimum cannot be retracted, so the
    affected typists are re-aggregated from scratch. Returns the keys with new rows, each with its
    `action`, as in `update_days`.
    """
    if _needs_rebuild(store, store.key_state):
        rebuild_keys(store)
    state_version = store.key_state.last_batch()
    raw_version = store.version()
    new_totals = stage(
        keys.key_totals(store.keystats_raw.written_since(state_version, raw_version))
    )
    if _get_replaced_lessons(store, state_version) is None:
        typists = stage(new_totals.select("user_id").distinct())
        stored_totals = store.key_state.read(among=typists)
        totals = _merge_key_state(stored_totals, new_totals)
    else:
        typists = stage(store.touched_since(state_version).select("user_id").distinct())
        stored_totals = store.key_state.read(among=typists)
        totals = keys.key_totals(store.keystats_raw.read(raw_version, among=typists))
    if state_version < raw_version:
        store.key_state.upsert(
            _with_rates_and_scores(totals), raw_version, replacing=typists
        )
    return _classify_upserts(new_totals, stored_totals, ["user_id", "key"])
