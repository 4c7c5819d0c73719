"""Test the CLI end to end, from one user's input files to their reports."""

import json

import pytest

from keycadence.cli import main
from keycadence.sources.archive import read_archive
from keycadence.sources.outputs import report_folders
from keycadence.sources.store import Store
from tests.sample import LESSONS
from tests.support import assert_matches_sql, values


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_end_to_end_from_files_to_reports(spark, run, tmp_path):
    (tmp_path / "history").mkdir()
    (tmp_path / "history/lessons.csv").write_text(
        "timeStamp,speed\n2024-12-01T08:00:00.000Z,100\n"
    )
    (tmp_path / "export.json").write_text(json.dumps(LESSONS[:2]))
    run("init @store")
    for _ in range(2):
        run("bootstrap @history @store --user-id 7")
    run("import @export.json @store --user-id 7")
    run("build @store @reports --min-attempts 1 --top-n 1")
    reports = report_folders(spark, f"{tmp_path}/reports")
    assert values(reports.weak.read(), "user_id", "key") == [(7, "€")]

    (tmp_path / "export.json").write_text(json.dumps(LESSONS))
    run("deduplicate @store @cleaned")
    run("refresh @export.json @cleaned @reports --user-id 7")
    assert values(reports.weak.read(), "weak_rank", "key") == [(1, "a"), (2, " ")]
    assert values(reports.daily.read(), "num_lessons") == [1, 1, 1, 2]

    run("archive @cleaned @archive")
    assert read_archive(spark, f"{tmp_path}/archive").count() == 5
    run("query practice_streaks @cleaned --output @streaks")
    assert values(spark.read.parquet(f"{tmp_path}/streaks"), "days") == [1, 1, 2]

    run("fetch @reports 7 8 --output @fetched")
    assert spark.read.parquet(f"{tmp_path}/fetched").count() == 4 + 5 + 2
    run("purge @cleaned @reports 2026-01-01")
    main(
        [
            "sql",
            f"{tmp_path}/cleaned",
            "TABLE lessons_raw",
            "--output",
            f"{tmp_path}/rest",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rest").isEmpty()
        and reports.weak.read().isEmpty()
    )


def test_stream_exports_ingests_new_json_files_incrementally(run, store, tmp_path):
    inbox = tmp_path / "inbox/user_id=7"
    inbox.mkdir(parents=True)
    for count in (2, 4):
        (inbox / f"{count}.json").write_text(json.dumps(LESSONS[:count]))
        run("stream-exports @inbox @store @job")
        assert values(store.lessons(), "user_id") == [7] * count


def test_maintenance_commands_on_copied_store(spark, run, awkward, tmp_path):
    run(f"copy {awkward.folder} @store --shallow")
    run("check @store @quarantine --output @checks")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/checks"), "raw_quality_report", awkward.folder
    )
    run(f"repair {awkward.path('export_files')} @store")
    run(f"merge-feed {awkward.path('lesson_feed')} @store")
    run(f"add-feed {awkward.path('lesson_feed')} @store")
    store = Store(spark, f"{tmp_path}/store")
    assert store.version() == store.daily_state.last_batch() == 2
    run(f"recover {awkward.path('export_files')} @store")
    run("compact @store")
    assert list(store.lessons_raw.batches()) == [4]


def test_stream_feed_writes_output_table(spark, run, awkward, tmp_path):
    run(f"stream-feed sessions {awkward.path('lesson_feed')} @job --output @sessions")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/sessions"), "stream_sessions", awkward.folder
    )


def test_stream_stream_join_matches_sql(spark, run, awkward, tmp_path):
    input_paths = f"{awkward.path('lessons_raw')} {awkward.path('keystats_raw')}"
    run(f"stream-missed-keys {input_paths} @job --salts 2 --output @missed")
    missed_keys_df = spark.read.parquet(f"{tmp_path}/missed")
    assert_matches_sql(missed_keys_df, "stream_lesson_key_join", awkward.folder)


def test_unknown_query_error_lists_available_queries(run, capsys):
    with pytest.raises(SystemExit):
        run("query no_such_report @tables")
    assert "weak_keys_report" in capsys.readouterr().err
