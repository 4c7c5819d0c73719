"""The daily, key and weak-key reports, and the jobs that store and publish them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, nullif

from keycadence.functions.measures import total
from keycadence.metrics import daily, keys
from keycadence.plans import building, purging
from keycadence.plans.publishing import union_reports, fetch_reports, publish_weak_keys
from keycadence.sources.outputs import ShardedOutput
from keycadence.sources.tables import (
    Tables,
    create_scratch_reports,
    create_scratch_store,
)
from keycadence.workspace import stage


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily speed, accuracy, keystrokes, latency, TTFE and rolling means per typist."""
    return daily.daily_metrics(*Tables(spark, folder).raw())


def pooled_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily report aggregated across all typists."""
    return daily.pooled_daily_metrics(*Tables(spark, folder).raw())


def lesson_ttfe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-lesson time to first error (TTFE) that the daily metric aggregates."""
    return daily.lesson_ttfe(Tables(spark, folder).keystats())


def key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each typist's attempts, misses, latency and weakness score per key."""
    return keys.key_metrics(Tables(spark, folder).keystats())


def pooled_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the key report and the 20 weakest keys, aggregated across all typists."""
    return keys.pooled_key_metrics(Tables(spark, folder).keystats())


def weak_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each typist's 20 weakest keys."""
    return keys.weak_keys(key_report(spark, folder))


def weak_score_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three components of each key's weakness score and the latency statistics used."""
    latency_cols = ("median_latency", "scored_latency", "imputed", "p95_latency")
    component_cols = ("miss_part", "latency_part", "rarity_part")
    scored = keys.scored_keys(Tables(spark, folder).keystats())
    return scored.select("user_id", "key", *latency_cols, *component_cols)


def _overwrite_twice(table: ShardedOutput, df: DataFrame) -> DataFrame:
    """Write twice to exercise overwriting a populated table, as every later refresh does."""
    df = stage(df)
    table.replace(df)
    table.replace(df)
    return table.read()


def daily_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the daily metrics table and return its stored contents."""
    return _overwrite_twice(
        create_scratch_store(spark).daily_metrics, daily_report(spark, folder)
    )


def key_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the key metrics table and return its stored contents."""
    totals = keys.with_rates(keys.key_totals(Tables(spark, folder).keystats()))
    return _overwrite_twice(create_scratch_store(spark).key_metrics, totals)


def key_report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the key report as CSV and read it back like a spreadsheet, empty strings as null."""
    output = create_scratch_reports(spark).key
    output.replace(key_report(spark, folder))
    return output.read().withColumn("last_timestamp", nullif("last_timestamp", lit("")))


def weak_keys_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish top-10 lists at a lower threshold, then the defaults; `kept` flags retained rows."""
    scored = stage(key_report(spark, folder))
    output = create_scratch_reports(spark).weak
    publish_weak_keys(keys.weak_keys(scored, min_attempts=50, top_n=10), output)
    retained = publish_weak_keys(keys.weak_keys(scored), output).withColumn(
        "kept", lit(True)
    )
    published = output.read().join(retained, "user_id", "left").fillna({"kept": False})
    return published.select(
        "user_id", "key", "weak_rank", "attempts", "weak_score", "kept"
    )


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report rows that importing the latest exports would add, remove or change."""
    tables = Tables(spark, folder)
    return building.preview_changes(*tables.raw(), tables.read("export_files"))


def _summarize_output(output: ShardedOutput, count: str, **aggs: Column) -> DataFrame:
    aliased = (agg.alias(name) for name, agg in aggs.items())
    return output.read().groupBy("user_id").agg(F.count("*").alias(count), *aliased)


def _join_summaries(*summaries: DataFrame) -> DataFrame:
    joined = reduce(lambda left, right: left.join(right, "user_id", "full"), summaries)
    return joined.fillna(
        0, [name for name, dtype in joined.dtypes if dtype == "bigint"]
    )


def metrics_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build both metric tables and the three reports, and summarize each per typist."""
    store = Tables(spark, folder).working_copy()
    reports = create_scratch_reports(spark)
    building.build_metrics(store, reports)
    daily_aggs = {
        "last_date": F.max("date"),
        "rolling_30d_error_rate": max_by("rolling_30d_error_rate", "date"),
    }
    weak_key_aggs = {
        "weakest_key": min_by("key", "weak_rank"),
        "weak_score": min_by("weak_score", "weak_rank"),
    }
    summary = _join_summaries(
        _summarize_output(
            store.daily_metrics,
            "daily_table_rows",
            total_keystrokes=total("total_keystrokes"),
        ),
        _summarize_output(store.key_metrics, "key_table_rows"),
        _summarize_output(reports.daily, "daily_csv_rows", **daily_aggs),
        _summarize_output(reports.key, "key_csv_rows"),
        _summarize_output(reports.weak, "weak_csv_rows", **weak_key_aggs),
    )
    count_cols = [name for name in summary.columns if name.endswith("_rows")]
    return summary.select(
        "user_id", *count_cols, "total_keystrokes", *daily_aggs, *weak_key_aggs
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Import, rebuild and publish over existing reports, and summarize the result per typist."""
    tables = Tables(spark, folder)
    store = tables.working_copy()
    reports = create_scratch_reports(spark)
    building.build_metrics(store, reports)
    refresh_result = building.run_full_refresh(
        store, tables.read("export_files"), reports
    )
    daily_aggs = {
        "total_lessons": total("num_lessons"),
        "last_date": F.max("date"),
        "rolling_7d_wpm": max_by("rolling_7d_wpm", "date"),
    }
    summary = _join_summaries(
        refresh_result,
        _summarize_output(reports.daily, "daily_rows", **daily_aggs),
        _summarize_output(reports.key, "key_rows"),
        _summarize_output(
            reports.weak, "weak_rows", weakest_key=min_by("key", "weak_rank")
        ),
    ).fillna({"status": "unchanged"})
    count_cols = ("daily_rows", "key_rows", "weak_rows")
    return summary.select(
        *refresh_result.columns, *count_cols, *daily_aggs, "weakest_key"
    )


def fetch_typist_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all reports, then fetch those of the typists who uploaded on the latest date."""
    tables = Tables(spark, folder)
    reports = create_scratch_reports(spark)
    building.build_metrics(tables.working_copy(), reports)
    uploads = tables.read("export_files").withColumn(
        "date", col("uploaded_at").cast("date")
    )
    last_date = uploads.agg(F.max("date")).first()[0]
    typists = uploads.filter(col("date") == lit(last_date))
    fetched = union_reports(fetch_reports(reports, typists)).drop("day", "weak_rank")
    return fetched.withColumn("last_timestamp", nullif("last_timestamp", lit("")))


def inactive_typist_purge(
    spark: SparkSession, folder: str, cutoff: str = "2024-04-01"
) -> DataFrame:
    """Purge inactive typists from a built store and its reports, and count the remaining rows."""
    store = Tables(spark, folder).working_copy()
    reports = create_scratch_reports(spark)
    building.build_metrics(store, reports)
    purge_result = purging.purge_inactive(store, reports, cutoff)
    datasets = {
        "lesson_rows": store.lessons(),
        "key_rows": store.keystats(),
        "daily_table_rows": store.daily_metrics.read(),
        "key_table_rows": store.key_metrics.read(),
        **{
            f"{name}_csv_rows": report.read()
            for name, report in reports._asdict().items()
        },
    }
    tagged = (
        df.select("user_id", lit(name).alias("place")) for name, df in datasets.items()
    )
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("user_id")
        .pivot("place", list(datasets))
        .count()
    )
    return _join_summaries(purge_result, counts)
