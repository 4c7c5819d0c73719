"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from keycadence.schemas import KEY_MEASURES
from keycadence.sources.tables import Tables, create_scratch_reports
from keycadence.streaming.arrivals import LessonClassifier, SlumpAlerts
from keycadence.streaming.imports import ExportImport, LiveRefresh
from keycadence.streaming.job import FeedJob
from keycadence.streaming.missed_keys import MissedKeyLog
from keycadence.streaming.reports import (
    FeedMonitor,
    LiveDailyReport,
    LiveSessions,
    LiveWeakKeys,
)
from keycadence.workspace import scratch_folder, stage


def _run_feed_job(job: type[FeedJob], spark: SparkSession, folder: str) -> DataFrame:
    feed = Tables(spark, folder).stream("lesson_feed")
    return job(spark, scratch_folder(spark, "stream")).run(feed)


def stream_export_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import exports as they arrive and return the status and new row counts of each."""
    tables = Tables(spark, folder)
    job = ExportImport(spark, scratch_folder(spark, "stream"), tables.working_copy())
    import_log = job.run(tables.stream("export_files"))
    return import_log.select(
        "export_id", "user_id", "mark", "status", "new_lessons", "new_key_rows"
    )


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh tables and reports as exports arrive; return weak keys with their previous rank."""
    tables = Tables(spark, folder)
    location = scratch_folder(spark, "stream")
    job = LiveRefresh(
        spark, location, tables.working_copy(), create_scratch_reports(spark)
    )
    job.catch_up()
    previous_ranks = stage(
        job.result().selectExpr("user_id", "key", "weak_rank AS previous_rank")
    )
    weak_keys = job.run(tables.stream("export_files")).join(
        previous_ranks, ["user_id", "key"], "left"
    )
    return weak_keys.select(
        "user_id", "weak_rank", "previous_rank", "key", *KEY_MEASURES
    )


def stream_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each typist's daily metrics from the lesson feed."""
    return _run_feed_job(LiveDailyReport, spark, folder)


def stream_weak_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each typist's weak-key list from the lesson feed."""
    return _run_feed_job(LiveWeakKeys, spark, folder)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the feed, extending or merging sessions as lessons arrive out of order."""
    return _run_feed_job(LiveSessions, spark, folder)


def stream_sliding_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Track lessons, typists, speed and late arrivals in 1-hour windows sliding by 15 minutes."""
    return _run_feed_job(FeedMonitor, spark, folder)


def stream_lesson_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify incoming lessons as new, duplicate, late or invalid."""
    return _run_feed_job(LessonClassifier, spark, folder)


def stream_slump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert each time a typist's speed drops well below their recent baseline."""
    return _run_feed_job(SlumpAlerts, spark, folder)


def stream_lesson_key_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the lesson and keystats streams to log missed keys with their lesson context."""
    tables = Tables(spark, folder)
    job = MissedKeyLog(spark, scratch_folder(spark, "stream"))
    return job.run(tables.stream("lessons_raw"), tables.stream("keystats_raw"))
