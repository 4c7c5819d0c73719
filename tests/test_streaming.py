"""Streaming jobs match the SQL results across micro-batches, failures and restarts."""

import random
from functools import partial
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, spark_partition_id

from keycadence import daily_metrics, key_metrics, schemas, weak_keys
from keycadence.plans import building
from keycadence.queries.sql import statement
from keycadence.sources.exports import explode_key_rows, explode_lessons, parse_exports
from keycadence.sources.store import Store
from keycadence.sources.tables import stream_table
from keycadence.streaming import imports, missed_keys
from keycadence.streaming.arrivals import LessonClassifier, SlumpAlerts
from keycadence.streaming.imports import ExportImport, LiveRefresh
from keycadence.streaming.missed_keys import MissedKeyLog, missed_keys_in_context
from keycadence.streaming.reports import (
    FeedMonitor,
    LiveDailyReport,
    LiveSessions,
    LiveWeakKeys,
)
from tests.awkward import make_edge_case_tables
from tests.sample import LESSONS, STAMPS, entry, lesson
from tests.support import (
    NOW,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    stop,
    unreadable,
    make_export_files,
    values,
)

TABLES = make_edge_case_tables()
MESSAGES = sorted(
    TABLES["lesson_feed"], key=lambda row: (row["received_at"], row["message_id"])
)
EXPORTS = sorted(TABLES["export_files"], key=lambda row: (row[2], row[0]))


class LandingZone:
    """A directory of Parquet files that acts as the streaming source for an input table."""

    def __init__(self, spark, parent: Path, name: str):
        self.folder, self.name = parent / name, name
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), name)

    def receive(self, rows) -> None:
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(schemas.INPUT_TABLES[self.name], rows), path)


def split_into_three_batches(rows: list) -> list[tuple]:
    return list(batched(rows, len(rows) // 3 + 1))


def shuffled(rows: list) -> list:
    return random.Random(5).sample(rows, len(rows))


def stop_after_applying(job, patch) -> None:
    """Make the job fail after writing its tables but before Spark commits the batch."""
    apply = job.apply
    patch.setattr(
        job, "apply", lambda batch_df, batch_id: stop(apply(batch_df, batch_id))
    )


def run_batches_with_failure(
    job_factory, landing: LandingZone, batches, inject_failure=stop_after_applying
):
    """Run a new job instance per batch. The second batch fails once and is then retried."""
    for batch_index, batch in enumerate(batches):
        landing.receive(batch)
        if batch_index == 1:
            with pytest.MonkeyPatch.context() as patch:
                inject_failure(failing_job := job_factory(), patch)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    failing_job.run(landing.stream)
        result_df = job_factory().run(landing.stream)
    return result_df


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (LiveDailyReport, "stream_daily_report"),
        (LiveWeakKeys, "stream_weak_keys"),
        (LiveSessions, "stream_sessions"),
        (FeedMonitor, "stream_sliding_activity"),
    ],
)
def test_live_reports_handle_out_of_order_messages(
    spark, awkward, tmp_path, job, query
):
    landing = LandingZone(spark, tmp_path, "lesson_feed")
    result_df = run_batches_with_failure(
        partial(job, spark, str(tmp_path)),
        landing,
        split_into_three_batches(shuffled(MESSAGES)),
    )
    assert_matches_sql(result_df, query, awkward.folder)


def test_lesson_classifier_keeps_state_across_batches(spark, awkward, tmp_path):
    job_factory = partial(LessonClassifier, spark, str(tmp_path))
    landing = LandingZone(spark, tmp_path, "lesson_feed")
    verdicts_df = run_batches_with_failure(
        job_factory, landing, split_into_three_batches(MESSAGES + MESSAGES[:30])
    )
    assert_matches_sql(verdicts_df, "stream_lesson_triage", awkward.folder)
    for verdict, table in job_factory().messages.items():
        expected = values(verdicts_df.filter(f"verdict = '{verdict}'"), "message_id")
        assert values(table.read(), "message_id") == expected != []


def test_slump_alerts_keep_state_across_batches(spark, awkward, tmp_path):
    landing = LandingZone(spark, tmp_path, "lesson_feed")
    batches = batched(MESSAGES + MESSAGES[:30], 90)
    alerts_df = run_batches_with_failure(
        partial(SlumpAlerts, spark, str(tmp_path)), landing, batches
    )
    assert_matches_sql(alerts_df, "stream_slump_alerts", awkward.folder)


def make_message(message_id: int, time: str, hits: int = 0) -> dict:
    return {
        "message_id": message_id,
        "user_id": 1,
        "received_at": NOW,
        "time_stamp": f"2024-10-01T{time}:00.000Z",
        "histogram": [{"code_point": 97, "hit_count": hits, "miss_count": 0}],
    }


def test_deduplication_keeps_late_first_delivery(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    landing = LandingZone(spark, tmp_path, "lesson_feed")
    landing.receive([make_message(1, "10:00")])
    job.run(landing.stream)
    landing.receive(
        [
            make_message(1, "10:00"),
            make_message(2, "10:10") | {"received_at": NOW.replace(2020)},
        ]
    )
    assert values(job.run(landing.stream), "lessons") == [2]


def get_unrelated_shard_files(folder: Path, user_id: int) -> list[Path]:
    """Return the files of all shards with no rows for the user, in any table under the folder."""

    def contains_user(path: Path) -> bool:
        if path.suffix == ".csv":
            return f"\n{user_id}," in path.read_text()
        return user_id in pq.ParquetFile(path).read()["user_id"].to_pylist()

    files = list(folder.rglob("shard=*/part-*"))
    user_shard_dirs = {path.parent for path in files if contains_user(path)}
    return [path for path in files if path.parent not in user_shard_dirs]


@pytest.mark.parametrize("job_type", [LiveDailyReport, LiveWeakKeys, LiveSessions])
def test_batch_reads_only_affected_shards(
    spark, configure, monkeypatch, tmp_path, job_type
):
    configure({"spark.keycadence.shardBytes": "2000"})
    landing = LandingZone(spark, tmp_path, "lesson_feed")
    for time, first_id in (("10:00", 0), ("10:10", 100)):
        landing.receive(
            [make_message(first_id + n, time, 200) | {"user_id": n} for n in range(30)]
        )
        with monkeypatch.context() as patch:
            patch.setattr("keycadence.streaming.job.COMPACT_AFTER", 1)
            job_type(spark, str(tmp_path)).run(landing.stream)
    job = job_type(spark, str(tmp_path))
    previous_result = job.result().toArrow()
    landing.receive([make_message(999, "10:20", hits=5)])
    with unreadable(get_unrelated_shard_files(tmp_path, user_id=1)):
        job.run(landing.stream)
    assert values(
        job.result().subtract(spark.createDataFrame(previous_result)), "user_id"
    ) == [1]


def test_incremental_refresh_skips_old_raw_rows_and_unrelated_shards(
    spark, configure, store, folders, tmp_path
):
    configure({"spark.keycadence.shardBytes": "1500"})
    history_df = explode_lessons(
        parse_exports(make_export_files(spark, *((n, LESSONS[:1]) for n in range(30))))
    )
    store.append(history_df.coalesce(1), explode_key_rows(history_df))
    job = LiveRefresh(spark, str(tmp_path), store, folders)
    job.apply(make_export_files(spark, (7, [])), 0)
    old_raw_files = list(tmp_path.glob("store/*_raw/batch=1/*.parquet"))
    with unreadable(old_raw_files + get_unrelated_shard_files(tmp_path, user_id=7)):
        job.apply(make_export_files(spark, (7, []), (7, LESSONS[:2])), 1)
    assert store.lessons().count() == 31
    assert_same_rows(
        folders.daily.read(), daily_metrics(store.lessons(), store.keystats())
    )
    assert_same_rows(folders.key.read(), key_metrics(store.keystats()))


def test_publishing_does_not_reread_state_tables(
    spark, monkeypatch, store, folders, tmp_path
):
    publish_changes = imports.publish_changes

    def publish_without_state(*arguments, **kwargs):
        with unreadable(tmp_path.glob("store/*_state/**/*.parquet")):
            return publish_changes(*arguments, **kwargs)

    monkeypatch.setattr(imports, "publish_changes", publish_without_state)
    job = LiveRefresh(spark, str(tmp_path), store, folders)
    job.apply(make_export_files(spark, (1, LESSONS[:1])), 0)
    malformed_lessons = [
        lesson(time_stamp, entry(97, 300, 1, 90))
        for time_stamp in (None, None, "", "never")
    ]
    job.apply(
        make_export_files(
            spark,
            (1, []),
            (1, LESSONS * 2),
            (2, malformed_lessons),
            (3, [lesson(None)]),
        ),
        1,
    )
    key_metrics_df = key_metrics(store.keystats())
    assert_same_rows(
        folders.daily.read(), daily_metrics(store.lessons(), store.keystats())
    )
    assert_same_rows(folders.key.read(), key_metrics_df)
    assert_same_rows(job.result(), weak_keys(key_metrics_df))


def test_late_lesson_merges_two_sessions(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    landing = LandingZone(spark, tmp_path, "lesson_feed")
    landing.receive([make_message(1, "10:00"), make_message(2, "11:00")])
    assert values(job.run(landing.stream), "lessons") == [1, 1]
    landing.receive([make_message(3, "10:30"), make_message(4, "09:45")])
    assert values(job.run(landing.stream), "first_stamp", "lessons") == [
        ("2024-10-01T09:45:00.000Z", 4)
    ]


def test_running_job_compacts_table_and_cleans_up_checkpoints(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("keycadence.streaming.job.COMPACT_AFTER", 2)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    job = LiveSessions(spark, str(tmp_path))
    landing = LandingZone(spark, tmp_path, "lesson_feed")
    for message_id, time in enumerate(["10:00", "11:00", "10:30", "15:00"]):
        landing.receive([make_message(message_id, time)])
    stream_df = stream_table(
        spark, str(landing.folder), landing.name, files_per_batch=1
    )
    query = job.start(stream_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(job.result(), "lessons") == [1, 3]
    assert list(job.sessions.batches()) == [2, 3]
    assert len(list(Path(job.sessions.path).glob("batch=*"))) == 2
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


def test_live_weak_keys_can_become_empty(spark, tmp_path):
    job = LiveWeakKeys(spark, str(tmp_path))
    landing = LandingZone(spark, tmp_path, "lesson_feed")
    landing.receive([make_message(1, "10:00", hits=200)])
    assert values(job.run(landing.stream), "key") == ["a"]
    landing.receive([make_message(2, "10:05", hits=-1)])
    assert job.run(landing.stream).isEmpty()


def test_missed_key_join_spreads_skewed_lesson_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    lessons_df = make_df(spark, schemas.LESSONS_RAW, [(1, 1, STAMPS[0])])
    skewed_rows = [
        (keystat_id, 1, STAMPS[0], 97, "a", 0, 1) for keystat_id in range(800)
    ]
    joined_df = missed_keys_in_context(
        lessons_df, make_df(spark, schemas.KEYSTATS_RAW, skewed_rows)
    )
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 400


def join_that_dies(*arguments):
    """Run the join but fail in the last state partition, when others may have committed state."""
    partition_check = assert_true(
        spark_partition_id() < 7, "stopped by the test"
    ).isNull()
    return missed_keys_in_context(*arguments).filter(partition_check)


def test_join_handles_any_arrival_order_and_recovers_from_failure(
    spark, awkward, tmp_path
):
    sources = [
        LandingZone(spark, tmp_path, name) for name in ("lessons_raw", "keystats_raw")
    ]
    for batch_index in range(3):
        for source in sources:
            source.receive(
                split_into_three_batches(shuffled(TABLES[source.name]))[batch_index]
            )
        job, (lessons, keystats) = MissedKeyLog(spark, str(tmp_path)), (
            s.stream for s in sources
        )
        if batch_index == 1:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(missed_keys, "missed_keys_in_context", join_that_dies)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    job.run(lessons, keystats)
        log_df = job.run(lessons, keystats)
    assert_matches_sql(log_df, "stream_lesson_key_join", awkward.folder)


def test_join_handles_invalid_and_duplicate_rows_without_state_store(spark, tmp_path):
    lessons, keystats = (
        LandingZone(spark, tmp_path, name) for name in ("lessons_raw", "keystats_raw")
    )
    lesson_row = (1, 1, STAMPS[0])
    miss_row = (1, 1, STAMPS[0], 32, " ", 0, 1)
    unmatched = [(2, None, STAMPS[0]), (3, 1, None), (4, 1, "2025-02-30T10:00:00.000Z")]
    invalid_key_rows = [
        (5, 1, STAMPS[0], 0, key, 0, n) for key, n in ((None, 1), ("", 1), ("a", None))
    ]
    batches = [
        ([], [], 0),
        (
            [lesson_row, *unmatched],
            [
                miss_row,
                miss_row,
                *invalid_key_rows,
                *(row + miss_row[3:] for row in unmatched),
            ],
            2,
        ),
        ([lesson_row, *unmatched], [miss_row], 6),
    ]
    job = MissedKeyLog(spark, str(tmp_path))
    for new_lessons, new_key_rows, expected_count in batches:
        lessons.receive(new_lessons)
        keystats.receive(new_key_rows)
        query = job.start(lessons.stream, keystats.stream)
        query.awaitTermination()
        logged_rows = values(
            job.result(), "keystat_id", "lesson_id", "key", "layout", "wpm"
        )
        assert logged_rows == [(1, 1, " ", None, None)] * expected_count
    assert not query.lastProgress.stateOperators


def test_late_misses_read_only_matching_days_and_are_logged_exactly_once(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.keycadence.shardBytes": "500"})
    lessons, keystats = (
        LandingZone(spark, tmp_path, name) for name in ("lessons_raw", "keystats_raw")
    )
    history = [(n, n, f"2024-10-{n:02}T10:00:00.000Z") for n in range(1, 31)]
    for batch in batched(history, 15):
        lessons.receive(batch)
        with monkeypatch.context() as patch:
            patch.setattr("keycadence.streaming.job.COMPACT_AFTER", 1)
            MissedKeyLog(spark, str(tmp_path)).run(lessons.stream, keystats.stream)
    keystats.receive([(*history[0], 97, "a", 0, 1)])
    job = MissedKeyLog(spark, str(tmp_path))
    with unreadable(get_unrelated_shard_files(tmp_path, user_id=1)):
        with monkeypatch.context() as patch:
            stop_after_applying(job, patch)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.run(lessons.stream, keystats.stream)
        assert values(job.run(lessons.stream, keystats.stream), "lesson_id", "key") == [
            (1, "a")
        ]


def stop_between_tables(_, patch) -> None:
    patch.setattr(Store, "write_lessons", stop)


def stop_before_publishing(_, patch) -> None:
    patch.setattr(imports, "publish_changes", stop)


@pytest.mark.parametrize("sabotage", [stop_between_tables, stop_after_applying])
def test_each_export_is_imported_exactly_once(spark, awkward, tmp_path, sabotage):
    store = awkward.working_copy()
    landing = LandingZone(spark, tmp_path, "export_files")
    job_factory = partial(ExportImport, spark, str(tmp_path), store)
    log_df = run_batches_with_failure(
        job_factory, landing, split_into_three_batches(EXPORTS), sabotage
    )
    expected = run_sql(awkward.folder, statement("stream_export_import"))
    assert_same_rows(log_df.select(*expected.column_names), expected)
    assert store.lessons().count() == len(TABLES["lessons_raw"]) + sum(
        values(log_df, "new_lessons")
    )
    new_key_row_count = sum(values(log_df, "new_key_rows"))
    assert store.keystats().count() == len(TABLES["keystats_raw"]) + new_key_row_count


def test_reports_recover_from_failure_before_publishing(
    spark, awkward, folders, tmp_path
):
    store = awkward.working_copy()
    landing = LandingZone(spark, tmp_path, "export_files")
    job_factory = partial(LiveRefresh, spark, str(tmp_path), store, folders)
    weak_keys_df = run_batches_with_failure(
        job_factory, landing, split_into_three_batches(EXPORTS), stop_before_publishing
    )
    expected = run_sql(awkward.folder, statement("stream_refresh"))
    assert_same_rows(weak_keys_df, expected.drop_columns("previous_rank"))

    outputs = (folders.daily, folders.key, store.daily_metrics, store.key_metrics)
    streaming_results = [output.read().toArrow() for output in outputs]
    building.build_metrics(store, folders)
    for output, rows in zip(outputs, streaming_results):
        assert_same_rows(output.read(), rows)
