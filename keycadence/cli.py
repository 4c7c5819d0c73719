"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keycadence.metrics.keys import MIN_ATTEMPTS, TOP_N
from keycadence.plans import (
    bootstrap,
    building,
    importing,
    publishing,
    purging,
    syncing,
    upkeep,
)
from keycadence.queries import catalog
from keycadence.session import build_session
from keycadence.sources import archive, uploads
from keycadence.sources.outputs import report_folders
from keycadence.sources.store import Store
from keycadence.sources.tables import Tables, read_table, stream_table
from keycadence.streaming.arrivals import LessonClassifier, SlumpAlerts
from keycadence.streaming.imports import ExportImport, LiveRefresh
from keycadence.streaming.missed_keys import NUM_SALTS, MissedKeyLog
from keycadence.streaming.reports import (
    FeedMonitor,
    LiveDailyReport,
    LiveSessions,
    LiveWeakKeys,
)

_FEED_STREAMING_JOBS = {
    "daily": LiveDailyReport,
    "weak-keys": LiveWeakKeys,
    "sessions": LiveSessions,
    "monitor": FeedMonitor,
    "triage": LessonClassifier,
    "slumps": SlumpAlerts,
}

_ARGUMENTS = {
    "store": {"help": "folder of the store"},
    "target": {"help": "folder to write to"},
    "tables": {"help": "folder with input tables as NAME.parquet, or a store"},
    "exports": {
        "help": "a JSON export, a folder of them, or an export_files table (*.parquet)"
    },
    "history": {"help": "a folder of CSV files, or a history_files table (*.parquet)"},
    "reports": {"help": "folder of the CSV reports"},
    "feed": {"help": "Parquet files of the lesson feed"},
    "lessons": {"help": "Parquet files of lessons"},
    "keystats": {"help": "Parquet files of key rows"},
    "location": {"help": "folder for the stream's checkpoint and tables"},
    "user_ids": {"type": int, "nargs": "+", "help": "the typists"},
    "cutoff": {
        "help": "erase typists whose last practice was before this date, as yyyy-MM-dd"
    },
    "statement": {"help": "a query that may name lessons_raw and keystats_raw"},
    "job": {"choices": _FEED_STREAMING_JOBS},
    "name": {"choices": catalog(), "metavar": "name", "help": "one of: %(choices)s"},
    "--reports": {
        "help": "also keep the metric tables current and publish to this folder"
    },
    "--shallow": {"action": "store_true", "help": "read the Parquet tables in place"},
    "--user-id": {
        "type": int,
        "help": "the typist, for files outside user_id=<number> folders",
    },
    "--min-attempts": {
        "type": int,
        "default": MIN_ATTEMPTS,
        "help": "needed to be a weak key",
    },
    "--top-n": {"type": int, "default": TOP_N, "help": "length of a weak-key list"},
    "--interval": {
        "help": "keep running with a batch every so often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most so many files into a batch",
    },
    "--salts": {
        "type": int,
        "default": NUM_SALTS,
        "help": "partitions for one lesson's key rows",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, arg_names
        return handler

    return decorator


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    if _is_parquet_path(args.exports):
        return read_table(spark, args.exports, "export_files")
    return uploads.read_export_files(spark, args.exports, args.user_id)


@_register_command("init", "store", "--output")
def _init_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the store's tables if they do not exist."""
    return Store(spark, args.store).create().describe()


@_register_command("copy", "tables", "store", "--shallow")
def _copy_raw_tables(spark: SparkSession, args: Namespace) -> None:
    """Initialize a new store from existing raw tables."""
    tables = Tables(spark, args.tables)
    store = Store(spark, args.store)
    if args.shallow:
        store.clone_from(tables.path("lessons_raw"), tables.path("keystats_raw"))
    else:
        store.fill_from(*tables.raw())
    store.create()


@_register_command("bootstrap", "history", "store", "--user-id", "--output")
def _bootstrap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load lessons.csv and keystats.csv files into the raw tables."""
    if _is_parquet_path(args.history):
        files_df = read_table(spark, args.history, "history_files")
    else:
        files_df = uploads.read_history_files(spark, args.history, args.user_id)
    return bootstrap.load_history(Store(spark, args.store), files_df).files


@_register_command("import", "exports", "store", "--user-id", "--output")
def _import_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import new lessons from each user's latest export."""
    return importing.import_latest(Store(spark, args.store), _read_exports(spark, args))


@_register_command("build", "store", "reports", "--min-attempts", "--top-n")
def _build_metrics(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both metric tables and write the three reports."""
    report_dirs = report_folders(spark, args.reports)
    building.build_metrics(
        Store(spark, args.store), report_dirs, args.min_attempts, args.top_n
    )


@_register_command(
    "refresh",
    "exports",
    "store",
    "reports",
    "--user-id",
    "--min-attempts",
    "--top-n",
    "--output",
)
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import exports, rebuild the metric tables and publish the reports that changed."""
    store = Store(spark, args.store)
    report_dirs = report_folders(spark, args.reports)
    return building.run_full_refresh(
        store, _read_exports(spark, args), report_dirs, args.min_attempts, args.top_n
    )


@_register_command("add-feed", "feed", "store")
def _append_feed(spark: SparkSession, args: Namespace) -> None:
    """Append new lessons from the feed and update the metric tables."""
    store = Store(spark, args.store)
    syncing.append_new_lessons(store, read_table(spark, args.feed, "lesson_feed"))
    building.update_metrics(store)


@_register_command("merge-feed", "feed", "store", "--output")
def _merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert lessons from the feed and update the metric tables."""
    store = Store(spark, args.store)
    merge_result_df = syncing.merge_lessons(
        store, read_table(spark, args.feed, "lesson_feed")
    )
    building.update_metrics(store)
    return merge_result_df


@_register_command("repair", "exports", "store", "--user-id", "--output")
def _repair_keystats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill keystats from exports for lessons that have none."""
    return upkeep.backfill_key_rows(
        Store(spark, args.store), _read_exports(spark, args)
    )


@_register_command("recover", "exports", "store", "--user-id", "--output")
def _recover_lessons(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing lessons older than each user's high-water mark from exports."""
    return upkeep.backfill_late_lessons(
        Store(spark, args.store), _read_exports(spark, args)
    )


@_register_command("compact", "store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw tables into one batch, reclaiming space from rows superseded by merges."""
    Store(spark, args.store).compact()


@_register_command("purge", "store", "reports", "cutoff", "--output")
def _purge_inactive_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete users inactive since before the cutoff date from the store and the reports."""
    store = Store(spark, args.store)
    report_dirs = report_folders(spark, args.reports)
    return purging.purge_inactive(store, report_dirs, args.cutoff).filter("purged")


@_register_command("fetch", "reports", "user_ids", "--output")
def _fetch_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the three published reports for the given users."""
    report_dirs = report_folders(spark, args.reports)
    return publishing.union_reports(
        publishing.fetch_reports(report_dirs, args.user_ids)
    )


@_register_command("sql", "store", "statement", "--output")
def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the raw tables."""
    Store(spark, args.store).register_views()
    return spark.sql(args.statement)


@_register_command("deduplicate", "tables", "target", "--output")
def _deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the raw tables into a new store, dropping exact duplicates."""
    return upkeep.deduplicate(
        *Tables(spark, args.tables).raw(), Store(spark, args.target)
    )


@_register_command("check", "tables", "target", "--output")
def _check_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count data quality rule violations and quarantine the invalid rows."""
    return upkeep.check_quality(*Tables(spark, args.tables).raw(), args.target)


@_register_command("archive", "tables", "target")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the lesson archive with gzip-compressed nested JSON."""
    nested_df = archive.nest_lessons(*Tables(spark, args.tables).raw())
    archive.write_archive(nested_df, args.target, compressed=True)


_STREAM_OPTIONS = ("--interval", "--files-per-batch", "--output")


@_register_command(
    "stream-exports",
    "exports",
    "store",
    "location",
    "--reports",
    "--user-id",
    *_STREAM_OPTIONS
)
def _stream_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import export files as they arrive."""
    store = Store(spark, args.store)
    if args.reports:
        job = LiveRefresh(
            spark, args.location, store, report_folders(spark, args.reports)
        )
    else:
        job = ExportImport(spark, args.location, store)
    if _is_parquet_path(args.exports):
        exports_df = stream_table(
            spark, args.exports, "export_files", args.files_per_batch
        )
    else:
        exports_df = uploads.stream_export_files(
            spark, args.exports, args.user_id, args.files_per_batch
        )
    return job.run(exports_df, interval=args.interval)


@_register_command("stream-feed", "job", "feed", "location", *_STREAM_OPTIONS)
def _stream_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the selected streaming job on the lesson feed."""
    feed_df = stream_table(spark, args.feed, "lesson_feed", args.files_per_batch)
    return _FEED_STREAMING_JOBS[args.job](spark, args.location).run(
        feed_df, interval=args.interval
    )


@_register_command(
    "stream-missed-keys", "lessons", "keystats", "location", "--salts", *_STREAM_OPTIONS
)
def _stream_missed_keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join the lesson and keystats streams to produce a log of missed keys."""
    lessons_df = stream_table(spark, args.lessons, "lessons_raw", args.files_per_batch)
    keystats_df = stream_table(
        spark, args.keystats, "keystats_raw", args.files_per_batch
    )
    job = MissedKeyLog(spark, args.location, args.salts)
    return job.run(lessons_df, keystats_df, interval=args.interval)


@_register_command("query", "name", "tables", "--output")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report or analysis without modifying the input tables."""
    return catalog()[args.name](spark, args.tables)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="keycadence", description="Typing-practice analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and display its result, or write it as Parquet if `--output` is set."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("keycadence").setLevel(logging.INFO)
    result_df = args.run(build_session(args.master), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=40)
