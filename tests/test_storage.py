"""Test batch tables, atomic store writes, sharded outputs and scratch directories."""

import csv
import gzip
import json
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pytest

from keycadence import schemas, workspace
from keycadence.queries.upkeep import nested_lesson_archive
from keycadence.sources import archive
from keycadence.sources.batches import BatchTable, BatchKind
from keycadence.sources.store import Store
from keycadence.workspace import (
    run_concurrently,
    estimate_scan_bytes,
    scratch_folder,
    scratch_scope,
    stage,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    snapshot_file_mtimes,
    make_df,
    stop,
    values,
)

NAME_VALUE_SCHEMA = {"name": "string", "value": "bigint"}


def create_timestamps_df(spark, *timestamps: str):
    return make_df(
        spark,
        {"user_id": "bigint", "time_stamp": "string"},
        [(1, ts) for ts in timestamps],
    )


def key_report(spark, *rows: tuple):
    return make_df(spark, schemas.KEY_REPORT, rows)


def read_csv_files(directory: str) -> list[list[list[str]]]:
    files = []
    for path in Path(directory).glob("shard=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file, strict=True)))
    return files


@pytest.mark.parametrize("compact_after", [None, 2])
def test_upsert_replaces_and_deletes_by_key(spark, tmp_path, compact_after):
    table = BatchTable(spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"], compact_after)
    table.append(
        make_df(
            spark,
            NAME_VALUE_SCHEMA,
            [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)],
        ),
        0,
    )
    updates_df = make_df(spark, NAME_VALUE_SCHEMA, [("a", 6), (None, 7)])
    table.upsert(updates_df, 1, replacing=updates_df)
    table.upsert(
        make_df(spark, NAME_VALUE_SCHEMA, [("a", 8)]),
        2,
        replacing=make_df(spark, NAME_VALUE_SCHEMA, [("a",), ("b",)]),
    )
    assert values(table.read(through=1), "value") == [3, 4, 6, 7]
    table.append(make_df(spark, NAME_VALUE_SCHEMA, [("a", 9)]), 3)
    assert values(table.read(), "value") == [4, 7, 8, 9]
    assert values(
        table.read(among=make_df(spark, {"name": "string"}, [(None,)])), "value"
    ) == [7]
    assert (table.batches() == {2: BatchKind.FULL, 3: BatchKind.APPEND}) == bool(
        compact_after
    )


def test_compaction_bounds_batch_count_without_rewriting_large_batch(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = BatchTable(
        spark, str(tmp_path), NAME_VALUE_SCHEMA, ["name"], compact_after=3
    )
    table.append(spark.range(20_000).selectExpr("string(id) AS name", "-1 AS value"), 0)
    large_batch_mtimes = snapshot_file_mtimes(tmp_path / "batch=0")
    for batch_id in range(1, 9):
        update_df = make_df(spark, NAME_VALUE_SCHEMA, [(str(batch_id % 3), batch_id)])
        table.upsert(update_df, batch_id, replacing=update_df if batch_id < 7 else None)
        assert len(list(tmp_path.glob("batch=*"))) <= 4
    assert snapshot_file_mtimes(tmp_path / "batch=0") == large_batch_mtimes
    assert values(table.read().filter("name IN ('0', '1', '2')"), "value") == [
        4,
        5,
        6,
        7,
        8,
    ]
    assert values(table.written_since(5), "value") == [6, 7, 8]
    assert values(table.replaced_since(4), "name") == ["0", "2"]


def test_batch_can_be_overwritten_and_is_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    for value in (1, 2):
        table.append(make_df(spark, NAME_VALUE_SCHEMA, [("a", value)]), 0)
    make_df(spark, NAME_VALUE_SCHEMA, [("unclosed", 3)]).write.parquet(
        str(tmp_path / "batch=1")
    )
    assert values(table.read(), "value") == [2]


def test_store_create_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.lessons()
    store.create().append(
        create_timestamps_df(spark, "a", "a"), create_timestamps_df(spark, "a")
    )
    mtimes_before = snapshot_file_mtimes(tmp_path)
    row_counts = dict(values(store.create().describe(), "table_name", "row_count"))
    assert row_counts == {
        "lessons_raw": 2,
        "keystats_raw": 1,
        "daily_metrics": 0,
        "key_metrics": 0,
    }
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_shallow_clone_preserves_source_and_continues_id_sequence(spark, awkward):
    mtimes_before = snapshot_file_mtimes(awkward.folder)
    store = awkward.working_copy()
    snapshot_df = store.lessons()
    store.append(
        create_timestamps_df(spark), create_timestamps_df(spark, "key row only")
    )
    store.append(
        create_timestamps_df(spark, "first", "second"), create_timestamps_df(spark)
    )
    store.upsert(create_timestamps_df(spark, "third"), create_timestamps_df(spark))
    stored_rows = values(store.lessons(), "id", "time_stamp")
    assert [timestamp for _, timestamp in stored_rows[-3:]] == [
        "first",
        "second",
        "third",
    ]
    assert len(dict(stored_rows)) == len(stored_rows)
    assert_same_rows(snapshot_df, awkward.lessons())
    assert snapshot_file_mtimes(awkward.folder) == mtimes_before


def test_ids_grow_with_row_count_and_are_never_reused(spark, store):
    for _ in range(2):
        store.append(
            spark.range(0, 400, 1, 40).toDF("user_id"), create_timestamps_df(spark)
        )
    ids = values(store.lessons(), "id")
    assert len(set(ids)) == 800 and ids[-1] < 2000
    store.compact(erasing=spark.range(400).toDF("user_id"))
    store.append(create_timestamps_df(spark, "later"), create_timestamps_df(spark))
    assert values(store.lessons(), "id")[0] > ids[-1]


def test_interrupted_compaction_loses_no_data_and_views_stay_current(spark, store):
    store.register_views().append(
        create_timestamps_df(spark, "a", "b"), create_timestamps_df(spark, "a", "b")
    )
    Store(spark, store.location).upsert(
        create_timestamps_df(spark, "a"), create_timestamps_df(spark)
    )
    assert values(spark.table("keystats_raw"), "time_stamp") == ["b"]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "_close", stop)
        store.compact()
    with pytest.raises(RuntimeError, match="compact it again"):
        store.lessons()
    store.compact()
    assert values(spark.table("lessons_raw"), "time_stamp") == ["a", "b"]
    assert values(spark.read.parquet(store.keystats_raw.path), "time_stamp") == ["b"]


def test_initializing_over_existing_store_raises(awkward, store):
    with pytest.raises(FileExistsError):
        store.fill_from(*awkward.raw())
    with pytest.raises(FileExistsError):
        store.clone_from(awkward.path("lessons_raw"), awkward.path("keystats_raw"))


def test_uncommitted_write_stays_invisible_after_later_commits(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store, "write_lessons", stop)
    uncommitted_df = create_timestamps_df(spark, "lost")
    with pytest.raises(InterruptedError):
        store.upsert(uncommitted_df, uncommitted_df, merge_log=uncommitted_df)
    assert store.keystats_raw.last_batch() > store.version()
    assert store.keystats().isEmpty()

    reopened_store = Store(spark, store.location)
    reopened_store.append(
        create_timestamps_df(spark, "kept"), create_timestamps_df(spark)
    )
    assert values(reopened_store.lessons(), "time_stamp") == ["kept"]
    assert reopened_store.keystats().isEmpty()
    assert reopened_store.log("merge_log").isEmpty()


def test_csv_round_trips_special_characters_and_is_spreadsheet_compatible(
    spark, folders
):
    keys = [
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        '"',
        ",",
        "\\",
        '\\"',
        "#",
        "null",
        "ß",
        "😀",
        ' "a" ',
    ]
    keys.append(chr(0xFFFF) * 3)
    report_df = key_report(
        spark, *((n % 2, key, 1, None, 1 / 3, "") for n, key in enumerate(keys))
    )
    folders.key.replace(report_df)
    assert_same_rows(folders.key.read(), report_df)
    written_keys = []
    for header, *rows in read_csv_files(folders.key.path):
        assert header == list(schemas.KEY_REPORT)
        assert rows == sorted(rows)
        assert all(row[3] == "" and float(row[4]) == 1 / 3 for row in rows)
        written_keys += [row[1] for row in rows]
    assert sorted(written_keys) == sorted(keys)


def test_replace_leaves_no_stale_rows(spark, store):
    store.key_metrics.replace(
        key_report(spark, *((user_id, "old") for user_id in range(20)))
    )
    store.key_metrics.replace(key_report(spark, (1, "new")))
    assert store.key_metrics.read().columns == list(schemas.KEY_METRICS)
    assert values(spark.read.parquet(store.key_metrics.path), "key") == ["new"]
    store.key_metrics.replace(key_report(spark))
    assert spark.read.parquet(store.key_metrics.path).isEmpty()


def test_incremental_replace_rewrites_only_affected_shard(spark, folders, configure):
    initial_rows = [(user_id, key) for user_id in range(20) for key in "ba"]
    folders.key.replace(key_report(spark, *initial_rows))
    files_before = set(Path(folders.key.path).rglob("*.csv"))
    configure({"spark.keycadence.shards": "3"})
    updated_df = key_report(spark, *initial_rows, (5, "A"))
    folders.key.replace(updated_df, updated_df.filter("key = 'A'"))
    assert_same_rows(folders.key.read(), updated_df)
    assert len(files_before - set(Path(folders.key.path).rglob("*.csv"))) == 1
    user_keys = [
        row[1]
        for rows in read_csv_files(folders.key.path)
        for row in rows
        if row[0] == "5"
    ]
    assert user_keys == ["A", "a", "b"]


def test_shard_count_grows_with_data_size(spark, folders, configure):
    report_df = stage(
        key_report(spark, *((user_id, "a") for user_id in range(300))).coalesce(1)
    )
    folders.key.replace(report_df)
    configure(
        {"spark.keycadence.shardBytes": str(estimate_scan_bytes(report_df) // 12)}
    )
    folders.key.replace(report_df, changed=report_df.limit(1))
    assert len(read_csv_files(folders.key.path)) == 16
    assert_same_rows(folders.key.read(), report_df)


def test_incremental_replace_clears_shard_with_no_remaining_rows(spark, folders):
    single_row_df = key_report(spark, (1, "a"))
    folders.key.replace(single_row_df)
    folders.key.replace(key_report(spark), single_row_df)
    assert folders.key.read().isEmpty()


def test_failed_write_preserves_previous_report(spark, folders):
    folders.key.replace(key_report(spark, (1, "old")))
    failing_df = spark.range(9).selectExpr(
        "id AS user_id", "raise_error('stopped') AS key"
    )
    with pytest.raises(Exception, match="stopped"):
        folders.key.replace(failing_df)
    assert values(folders.key.read(), "key") == ["old"]


def test_archive_uses_export_field_names_and_overwrites_all_month_partitions(
    awkward, tmp_path
):
    nested_df = stage(archive.nest_lessons(*awkward.raw()))
    (tmp_path / "unrelated.txt").touch()
    archive.write_archive(nested_df, str(tmp_path))
    archive.write_archive(nested_df.filter("time_stamp LIKE '2024-03%'"), str(tmp_path))
    assert [path.name for path in tmp_path.glob("*/month=*")] == ["month=2024-03"]
    assert (tmp_path / "unrelated.txt").exists()
    lines = [
        line
        for path in tmp_path.rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    lessons = [json.loads(line) for line in lines]
    entries = [entry for lesson in lessons for entry in lesson["histogram"]]
    assert set().union(*entries) == {"codePoint", "hitCount", "missCount", "timeToType"}
    assert set().union(*lessons) >= {"user_id", "timeStamp", "textType", "time"}


def test_archive_files_are_gzipped_and_respect_record_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(archive, "LESSONS_PER_FILE", 3, raising=False)
    archive_df = nested_lesson_archive(spark, awkward.folder)
    paths = [Path(unquote(urlparse(uri).path)) for uri in archive_df.inputFiles()]
    assert {path.suffix for path in paths} == {".gz"}
    assert (
        max(len(gzip.decompress(path.read_bytes()).splitlines()) for path in paths) <= 3
    )
    assert_matches_sql(archive_df, "nested_lesson_archive", awkward.folder)


def test_nest_lessons_partition_count_scales_with_keystats_rows(
    spark, typical, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 4000, raising=False)
    nested_df = archive.nest_lessons(*typical.raw())
    entry_counts_df = nested_df.selectExpr(
        "spark_partition_id() AS task", "size(histogram) AS entries"
    )
    assert (
        max(values(entry_counts_df.groupBy("task").sum("entries"), "sum(entries)"))
        < 8000
    )


def test_nest_lessons_caps_partitions_to_avoid_shuffle_buffering(awkward, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1)
    nested_df = archive.nest_lessons(*awkward.raw())
    assert nested_df.rdd.getNumPartitions() == 200


@pytest.mark.parametrize(
    ("rows", "tasks"), [(1989, 199), (2000, 200), (10000, 200), (10001, 1001)]
)
def test_task_count_is_capped_until_max_rows_per_task_is_exceeded(
    spark, monkeypatch, rows, tasks
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(workspace, "MAX_ROWS_PER_TASK", 50, raising=False)
    assert workspace.estimate_task_count(spark.range(rows - 7), spark.range(7)) == tasks


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = Path(scratch_folder(spark, "lasting"))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: Path(scratch_folder(spark, "passing"))
        )
        assert scoped_dir.is_dir()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.is_dir()
    assert not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "stage")
