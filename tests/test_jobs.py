"""Test batch job output, failure recovery and idempotency."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from keycadence import daily_metrics, key_metrics, schemas
from keycadence.plans import (
    building,
    importing,
    publishing,
    purging,
    state,
    syncing,
    upkeep,
)
from keycadence.sources.outputs import ShardedOutput
from keycadence.sources.store import Store
from keycadence.sources.tables import Tables
from tests.sample import LESSONS, STAMPS, entry, lesson
from tests.support import (
    NOW,
    assert_same_rows,
    snapshot_file_mtimes,
    make_df,
    stop,
    unreadable,
    make_export_files,
    values,
    write_tables,
)


def feed(spark, *messages: tuple):
    """Build one user's feed from (id, timestamp, keys) tuples. Higher IDs are received later."""
    rows = [
        {
            "message_id": message_id,
            "user_id": 1,
            "received_at": NOW + timedelta(minutes=message_id),
            "time_stamp": time_stamp,
            "errors": message_id,
            "histogram": [
                {"code_point": ord(key), "hit_count": 1, "miss_count": 0}
                for key in keys
            ],
        }
        for message_id, time_stamp, keys in messages
    ]
    return make_df(spark, schemas.LESSON_FEED, rows)


def assert_metrics_are_current(store: Store) -> None:
    daily_df = daily_metrics(store.lessons(), store.keystats())
    key_df = key_metrics(store.keystats())
    reports = building.read_stored_reports(store)
    assert_same_rows(reports.daily, daily_df)
    assert_same_rows(reports.key, key_df)
    assert_same_rows(
        store.daily_metrics.read(),
        schemas.conform_to_schema(daily_df, schemas.DAILY_METRICS),
    )
    assert_same_rows(
        store.key_metrics.read(), schemas.conform_to_schema(key_df, schemas.KEY_METRICS)
    )


def test_imports_only_lessons_after_watermark(spark, store):
    initial_export_df = make_export_files(spark, (1, [*LESSONS[:2], lesson(None)]))
    first_run = importing.import_latest(store, initial_export_df).first()
    assert (first_run.mark, first_run.new_lessons, first_run.skipped_lessons) == (
        None,
        3,
        0,
    )

    late_lesson = lesson("2024-12-31T00:00:00.000Z", entry(97, 1, 0))
    export_df = make_export_files(
        spark, (1, [*LESSONS, LESSONS[3], late_lesson, lesson(None)])
    )
    second_run = importing.import_latest(store, export_df).first()
    assert (second_run.mark, second_run.total_lessons, second_run.skipped_lessons) == (
        STAMPS[1],
        7,
        1,
    )
    assert (second_run.new_lessons, second_run.new_key_rows) == (3, 6)
    assert values(store.lessons(), "time_stamp") == [*STAMPS, STAMPS[3], None]
    assert store.keystats().count() == 11

    mtimes_before = snapshot_file_mtimes(store.location)
    assert importing.import_latest(store, export_df).first().status == "unchanged"
    assert snapshot_file_mtimes(store.location) == mtimes_before


def test_rejected_export_does_not_block_other_users(spark, store):
    exports_df = make_export_files(spark, (1, LESSONS), (1, "{}"), (2, LESSONS))
    results = values(
        importing.import_latest(store, exports_df), "user_id", "status", "validity"
    )
    assert results == [(1, "rejected", "not_array"), (2, "imported", "ok")]
    assert set(
        values(store.lessons(), "user_id") + values(store.keystats(), "user_id")
    ) == {2}


def test_repeated_refresh_does_not_rewrite_reports(awkward, folders, tmp_path):
    store = awkward.working_copy()
    exports_df = awkward.read("export_files")
    assert "published" in values(
        building.run_full_refresh(store, exports_df, folders), "status"
    )
    assert_metrics_are_current(store)
    mtimes_before = snapshot_file_mtimes(tmp_path / "reports")
    rerun_df = building.run_full_refresh(store, exports_df, folders)
    assert set(values(rerun_df, "status")) == {"failed", "unchanged"}
    assert snapshot_file_mtimes(tmp_path / "reports") == mtimes_before


def test_refresh_does_not_reread_aggregated_key_rows(spark, folders, tmp_path):
    # These key rows have no matching lesson yet; the export adds rows for two of their timestamps.
    orphan_key_rows = [
        (0, user_id, time_stamp, 97, key, hits, 1, 70)
        for user_id in (1, None)
        for time_stamp in (STAMPS[0], "Invalid Date", "", None)
        for key, hits in (("a", 3), ("a", 3), ("b", None), ("", 1), (None, 1))
    ]
    raw_dir = write_tables(
        tmp_path, lessons_raw=[(0, 2, STAMPS[0])] * 2, keystats_raw=orphan_key_rows
    )
    store = Tables(spark, raw_dir).working_copy()
    building.build_metrics(store, folders)
    exports_df = make_export_files(
        spark, (1, [*LESSONS, LESSONS[0], lesson(None, entry(97, 1, 1, 5))])
    )
    with unreadable([tmp_path / "keystats_raw.parquet"]):
        assert values(
            building.run_full_refresh(store, exports_df, folders), "status"
        ) == ["published"]
    assert_metrics_are_current(store)


def test_refresh_recomputes_aggregates_after_merge_or_interrupted_purge(
    spark, store, folders
):
    exports_df = make_export_files(spark, (1, LESSONS))
    building.run_full_refresh(store, exports_df, folders)
    syncing.merge_lessons(store, feed(spark, (1, STAMPS[0], "x")))
    building.run_full_refresh(store, exports_df, folders)
    assert_metrics_are_current(store)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "compact", stop)
        purging.purge_inactive(store, folders, "2026-01-01")
    building.run_full_refresh(store, exports_df, folders)
    assert_metrics_are_current(store)


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Store, "write_lessons"), (state, "rebuild_keys"), (ShardedOutput, "replace")],
)
def test_interrupted_refresh_publishes_on_retry(
    spark, store, folders, tmp_path, owner, step
):
    exports_df = make_export_files(spark, (1, LESSONS))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, stop)
        building.run_full_refresh(store, exports_df, folders)
    assert not snapshot_file_mtimes(tmp_path / "reports")

    assert values(building.run_full_refresh(store, exports_df, folders), "status") == [
        "published"
    ]
    assert values(folders.daily.read(), "num_lessons") == [1, 1, 2]
    assert values(folders.weak.read(), "weak_rank", "key") == [(1, "a"), (2, " ")]


def test_partial_publish_completes_on_retry(spark, store, folders):
    exports_df = make_export_files(spark, (1, LESSONS))
    original_replace = ShardedOutput.replace

    def fail_on_weak_keys(output: ShardedOutput, *args) -> None:
        (stop if output == folders.weak else original_replace)(output, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ShardedOutput, "replace", fail_on_weak_keys)
        building.run_full_refresh(store, exports_df, folders)
    assert folders.daily.exists() and not folders.weak.exists()
    assert values(building.run_full_refresh(store, exports_df, folders), "status") == [
        "published"
    ]
    assert values(folders.weak.read(), "key") == [" ", "a"]


def test_user_with_rejected_export_keeps_previous_reports(
    spark, store, folders, configure
):
    configure({"spark.keycadence.shards": "1"})
    building.run_full_refresh(
        store, make_export_files(spark, (1, LESSONS[:1])), folders
    )
    importing.import_latest(store, make_export_files(spark, (1, LESSONS)))
    result_df = building.run_full_refresh(
        store, make_export_files(spark, (1, None), (2, LESSONS)), folders
    )
    assert values(result_df, "user_id", "status") == [(1, "failed"), (2, "published")]
    assert values(folders.daily.read(), "user_id") == [1, 2, 2, 2]


def test_numeric_overflow_nulls_only_affected_aggregates(spark, store, folders):
    max_bigint = 2**63 - 1
    overflow_lessons = [
        lesson(
            STAMPS[0],
            entry(97, max_bigint, 1),
            entry(97, 5, 0),
            entry(98, 7, 0),
            length=max_bigint,
        ),
        lesson(STAMPS[1], length=max_bigint, speed="too fast"),
    ]
    body = json.dumps(overflow_lessons).replace('"too fast"', "1e999")
    result_df = building.run_full_refresh(
        store, make_export_files(spark, (1, LESSONS), (2, body)), folders
    )
    assert values(result_df, "status") == ["published"] * 2
    unaffected_dfs = [
        df.filter("user_id = 1") for df in (store.lessons(), store.keystats())
    ]
    assert_same_rows(
        folders.daily.read().filter("user_id = 1"), daily_metrics(*unaffected_dfs)
    )
    daily_df = folders.daily.read().filter("user_id = 2")
    assert values(daily_df, "total_chars", "total_keystrokes", "avg_wpm") == [
        (None, None, 40)
    ]

    importing.import_latest(
        store, make_export_files(spark, (2, [lesson(STAMPS[2], entry(97, 1, 1))]))
    )
    state.update_keys(store)
    key_state_df = store.key_state.read().filter("user_id = 2")
    assert values(key_state_df, "key", "attempts", "errors") == [
        ("a", None, 2),
        ("b", 7, 0),
    ]


def test_fetch_reports_reads_only_shards_of_requested_users(
    spark, store, folders, tmp_path
):
    building.run_full_refresh(
        store, make_export_files(spark, *((n, LESSONS) for n in range(20))), folders
    )
    report_paths = (tmp_path / "reports").rglob("*.csv")
    with unreadable(path for path in report_paths if "\n7," not in path.read_text()):
        daily_df, key_df, weak_df = publishing.fetch_reports(folders, [7, 7])
        assert values(daily_df, "row_no", "num_lessons") == [(1, 2), (2, 1), (3, 1)]
        assert values(key_df, "user_id") == [7] * 5
        assert values(weak_df, "row_no", "key") == [(1, "a"), (2, " ")]
        assert publishing.fetch_reports(folders, []).daily.isEmpty()
    assert publishing.fetch_reports(folders, [99]).key.isEmpty()


def test_purge_removes_user_from_all_files_after_interruption(
    spark, store, folders, tmp_path
):
    def read_user_ids_on_disk() -> set[int]:
        tables = (pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet"))
        csv_lines = (
            line
            for path in tmp_path.rglob("*.csv")
            for line in path.open().readlines()[1:]
        )
        parquet_user_ids = {
            user_id for table in tables for user_id in table["user_id"].to_pylist()
        }
        return parquet_user_ids | {int(line.partition(",")[0]) for line in csv_lines}

    exports_df = make_export_files(
        spark, (1, LESSONS[:3]), (2, LESSONS), (3, [lesson("Invalid Date")])
    )
    importing.import_sequentially(store, exports_df)
    building.build_metrics(store, folders)
    syncing.merge_lessons(store, feed(spark, (1, STAMPS[0], "x"), (2, None, "y")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "compact", stop)
        purging.purge_inactive(store, folders, "2025-02-15")
    result_df = purging.purge_inactive(store, folders, "2025-02-15")
    assert values(result_df.filter("purged"), "user_id", "removed_lessons") == [(1, 3)]
    assert read_user_ids_on_disk() == {2, 3}

    mtimes_before = snapshot_file_mtimes(tmp_path)
    assert (
        values(purging.purge_inactive(store, folders, "2025-02-15"), "purged")
        == [False] * 2
    )
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_empty_weak_key_list_keeps_previous_list_by_default(spark, store, folders):
    high_volume_lesson = lesson(
        STAMPS[0], entry(ord("x"), 900, 1, 90), entry(ord("y"), 300, 9, 90)
    )
    importing.import_latest(
        store, make_export_files(spark, (1, LESSONS), (2, [high_volume_lesson]))
    )
    assert building.build_metrics(store, folders) == (4, 7)
    strict_reports = building.read_stored_reports(store, min_attempts=500)
    assert values(
        publishing.publish_weak_keys(strict_reports.weak, folders.weak), "user_id"
    ) == [1]
    assert values(folders.weak.read(), "user_id", "key") == [
        (1, " "),
        (1, "a"),
        (2, "x"),
    ]
    assert publishing.publish_changes(strict_reports, folders).isEmpty()
    publishing.publish_changes(strict_reports, folders, keep_previous_lists=False)
    assert values(folders.weak.read(), "user_id", "key") == [(2, "x")]


def test_merge_keeps_latest_message_within_and_across_runs(spark, store):
    importing.import_latest(
        store, make_export_files(spark, (1, [LESSONS[0], *LESSONS[:2]]))
    )
    messages_df = feed(
        spark,
        (5, STAMPS[0], "x"),
        (7, STAMPS[0], "yz"),
        (8, STAMPS[1], ""),
        (9, None, "q"),
    )
    syncing.merge_lessons(store, messages_df.union(messages_df))
    assert values(store.lessons(), "errors") == [7, 8]
    assert values(store.keystats(), "key_char") == ["y", "z"]
    assert values(store.log("quarantined_messages"), "message_id") == [9]

    mtimes_before = snapshot_file_mtimes(store.location)
    assert syncing.merge_lessons(
        store, messages_df.union(feed(spark, (6, STAMPS[0], "w")))
    ).isEmpty()
    assert snapshot_file_mtimes(store.location) == mtimes_before


def test_incremental_updates_match_full_rebuild(awkward):
    store = awkward.working_copy()
    messages_df = awkward.read("lesson_feed")
    building.update_metrics(store)
    syncing.append_new_lessons(store, messages_df.filter("message_id < 150"))
    syncing.append_new_lessons(store, messages_df)
    building.update_metrics(store)
    assert_metrics_are_current(store)
    assert syncing.append_new_lessons(store, messages_df).isEmpty()
    assert state.update_days(store).isEmpty()
    assert state.update_keys(store).isEmpty()

    syncing.merge_lessons(store, messages_df)
    building.update_metrics(store)
    assert_metrics_are_current(store)


def test_replacing_lesson_removes_its_keys_from_metrics(spark, store):
    syncing.merge_lessons(store, feed(spark, (1, STAMPS[0], "x")))
    building.update_metrics(store)
    syncing.merge_lessons(store, feed(spark, (2, STAMPS[0], "")))
    building.update_metrics(store)
    assert store.key_metrics.read().isEmpty()


def test_compaction_preserves_rows_without_double_counting(spark, store):
    syncing.merge_lessons(store, feed(spark, (1, STAMPS[0], "xy"), (2, STAMPS[1], "x")))
    building.update_metrics(store)
    correction_df = feed(spark, (3, STAMPS[0], "z"))
    syncing.merge_lessons(store, correction_df)
    lessons_before = store.lessons().toArrow()
    keystats_before = store.keystats().toArrow()
    store.compact()
    assert len(store.lessons_raw.batches()) == len(store.keystats_raw.batches()) == 1
    assert_same_rows(store.lessons(), lessons_before)
    assert_same_rows(store.keystats(), keystats_before)
    assert syncing.merge_lessons(store, correction_df).isEmpty()
    building.update_metrics(store)
    assert values(store.key_metrics.read(), "key", "attempts") == [("x", 1), ("z", 1)]


def test_deduplication_splits_input_into_unique_and_removed_rows(
    spark, awkward, tmp_path
):
    deduped_store = Store(spark, str(tmp_path))
    removed_df = upkeep.deduplicate(*awkward.raw(), deduped_store)
    for name, deduped_df in (
        ("lessons_raw", deduped_store.lessons()),
        ("keystats_raw", deduped_store.keystats()),
    ):
        duplicates_df = awkward.read(name).join(
            removed_df.filter(f"table_name = '{name}'"), "id", "left_semi"
        )
        assert not duplicates_df.isEmpty()
        assert_same_rows(deduped_df.union(duplicates_df), awkward.read(name))
        assert deduped_df.drop("id").distinct().count() == deduped_df.count()


def test_key_row_backfill_is_append_only_and_idempotent(awkward):
    store = awkward.working_copy()
    exports_df = awkward.read("export_files")
    restored_count = sum(
        values(upkeep.backfill_key_rows(store, exports_df), "restored_rows")
    )
    assert store.keystats().exceptAll(awkward.keystats()).count() == restored_count > 0
    assert awkward.keystats().exceptAll(store.keystats()).isEmpty()
    assert_same_rows(store.lessons(), awkward.lessons())

    mtimes_before = snapshot_file_mtimes(store.location)
    assert not any(values(upkeep.backfill_key_rows(store, exports_df), "restored_rows"))
    assert snapshot_file_mtimes(store.location) == mtimes_before


def test_lessons_skipped_due_to_clock_skew_are_backfilled_once(spark, store):
    future_lesson = lesson("2036-01-01T00:00:00.000Z")
    importing.import_latest(store, make_export_files(spark, (1, [future_lesson])))
    exports_df = make_export_files(
        spark,
        (1, [*LESSONS[:2], future_lesson]),
        (1, [*LESSONS, *LESSONS, future_lesson]),
    )
    assert upkeep.backfill_late_lessons(store, exports_df).count() == 4
    assert upkeep.backfill_late_lessons(store, exports_df).isEmpty()
    assert values(store.lessons(), "time_stamp") == [
        *STAMPS,
        future_lesson["timeStamp"],
    ]
    assert store.keystats().count() == 8


def test_invalid_rows_are_quarantined_with_violated_rules(spark, tmp_path):
    lessons = [
        (1, 1, STAMPS[0], None, None, 100, 30_000, 2, 200.5),
        (2, 1, "", None, None, 1, None, 2, -1),
    ]
    keystats = [(1, 1, STAMPS[0], 32, " ", 1, 0, 0), (2, 1, None, -1, "a", 1, 0, 0)]
    upkeep.check_quality(
        make_df(spark, schemas.LESSONS_RAW, lessons),
        make_df(spark, schemas.KEYSTATS_RAW, keystats),
        str(tmp_path),
    )

    def read_quarantine(table_name: str) -> list:
        return values(
            spark.read.parquet(f"{tmp_path}/{table_name}_quarantine"),
            "id",
            "broken_rules",
        )

    violated_rules = [
        "malformed_stamp",
        "missing_number",
        "negative_number",
        "errors_over_length",
    ]
    assert read_quarantine("lessons_raw") == [(2, violated_rules)]
    assert read_quarantine("keystats_raw") == [(2, ["null_stamp", "key_mismatch"])]
