"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from keycadence import workspace
from keycadence.operators import joins
from keycadence.operators.joins import JoinPartitioning, null_safe_join, salted_join
from keycadence.plans import importing
from keycadence.queries import catalog, ingest, keys, lessons, reports
from keycadence.sources.exports import parse_exports
from tests.support import assert_matches_sql, assert_same_rows, values


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("daily_report", 2, 3),
        ("key_report", 1, 2),
        ("weak_keys_report", 1, 2),
        ("weak_key_history", 1, 2),
        ("practice_sessions", 1, 2),
    ],
)
def test_reports_scan_each_table_once_without_python_udfs(
    spark, typical, name, scans, shuffles
):
    plan = get_executed_plan(catalog()[name](spark, typical.folder))
    assert plan.count("FileScan") == scans
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Join|SinglePartition", plan)


def test_key_report_uses_hash_aggregate_without_sort_before_shuffle(spark, typical):
    plan = get_executed_plan(reports.key_report(spark, typical.folder))
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert "HashAggregate" in before_first_shuffle
    assert "Sort" not in before_first_shuffle


def test_filters_are_pushed_down_and_columns_are_pruned(spark, typical):
    assert "GreaterThan(miss_count,0)" in get_executed_plan(
        reports.lesson_ttfe(spark, typical.folder)
    )
    assert "time_stamp" not in get_executed_plan(
        reports.weak_score_breakdown(spark, typical.folder)
    )


def test_files_are_parsed_once(spark, typical):
    exports_plan = get_executed_plan(
        ingest.flatten_export_histograms(spark, typical.folder)
    )
    assert exports_plan.count("columnNameOfCorruptRecord") == 1
    csv_plan = get_executed_plan(ingest.read_keystats_csv(spark, typical.folder))
    assert csv_plan.count(r"(?!\r?\n|\z)") == 1


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "screened"])
def test_superseded_exports_are_filtered_before_shuffle(typical, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    exports_df = typical.read("export_files")
    latest_df = importing.get_latest_exports(exports_df, typical.lessons())
    plan_above_scan = get_executed_plan(parse_exports(latest_df)).partition("FileScan")[
        0
    ]
    assert "BroadcastHashJoin" in plan_above_scan.rpartition("Exchange")[2]
    assert latest_df.count() == exports_df.select("user_id").distinct().count()


def test_first_and_last_lessons_are_limited_before_shuffle(spark, typical):
    plan = get_executed_plan(lessons.typist_summary(spark, typical.folder))
    assert len(re.findall(r"WindowGroupLimit \[user_id.*, 10, Partial", plan)) == 2


def test_lesson_join_is_salted_only_above_broadcast_threshold(
    spark, typical, configure
):
    assert "_salt" not in get_executed_plan(
        keys.layout_weak_keys(spark, typical.folder)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "_salt" in get_executed_plan(keys.layout_weak_keys(spark, typical.folder))


@pytest.mark.parametrize("name", ["finger_metrics", "layout_weak_keys"])
def test_lesson_join_partition_count_scales_with_keystats_rows(
    typical, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 4000, raising=False)
    result_df = catalog()[name](typical.spark, typical.folder)
    plan = get_executed_plan(result_df)
    assert re.search("ShuffledHashJoin .*_salt", plan)
    assert not re.search("(Sort|Exchange) .*_salt#", plan)
    partition_counts = re.findall(r"Exchange .*_task#.*, (\d+)\), REPARTITION", plan)
    assert len(partition_counts) == 2
    assert all(
        typical.keystats().count() / int(count) <= 4000 for count in partition_counts
    )
    assert_matches_sql(result_df, name, typical.folder)


@pytest.mark.parametrize("name", ["finger_metrics", "layout_weak_keys"])
def test_lesson_join_caps_partitions_to_avoid_shuffle_buffering(
    awkward, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1)
    result_df = catalog()[name](awkward.spark, awkward.folder)
    assert (
        re.findall(
            r"Exchange .*_task#.*, (\d+)\), REPARTITION", get_executed_plan(result_df)
        )
        == ["200"] * 2
    )
    assert_matches_sql(result_df, name, awkward.folder)


@pytest.mark.parametrize("name", ["finger_metrics", "layout_weak_keys"])
def test_keystats_partial_counts_group_by_slot_not_lesson(awkward, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(catalog()[name](awkward.spark, awkward.folder))
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*)\], functions=\[partial_count\(1\)\]", plan
    )
    assert {re.sub(r"#\w+", "", columns) for columns in grouping_keys} == {"_slot"}


@pytest.mark.parametrize("name", ["finger_metrics", "layout_weak_keys"])
def test_lessons_above_row_limit_are_not_broadcast_despite_small_files(
    awkward, monkeypatch, name
):
    monkeypatch.setattr(
        joins, "MAX_BROADCAST_ROWS", awkward.lessons().count() - 1, raising=False
    )
    result_df = catalog()[name](awkward.spark, awkward.folder)
    assert re.search("ShuffledHashJoin .*time_stamp", get_executed_plan(result_df))
    assert_matches_sql(result_df, name, awkward.folder)


def test_finger_metrics_aggregate_only_by_user_and_key_position(typical):
    plan = get_executed_plan(keys.finger_metrics(typical.spark, typical.folder))
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\]", re.sub(r"#\w+", "", plan)
    )
    assert set(grouping_keys) == {"user_id, hand, finger, key_row"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_keys_sharing_hash_slot_with_hot_key_match_once(
    spark, configure, monkeypatch, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "SLOTS_PER_TASK", 1, raising=False)
    df = spark.range(2000).selectExpr("id", "int(IF(id < 200, id % 40, 7)) AS key")
    lookup_df = spark.range(30).selectExpr(
        "IF(id = 0, 5000000000, id) AS key", "id AS value"
    )
    joined_df = salted_join(
        df, lookup_df, ["key"], "id", how, 200, JoinPartitioning(4, [])
    )
    assert_same_rows(joined_df, null_safe_join(df, lookup_df, ["key"], how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partitioned_salted_join_matches_nulls_and_spreads_hot_key(
    spark, configure, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(2000).selectExpr("id", "IF(id < 400, id % 40, NULL) AS key")
    lookup_df = spark.range(30).selectExpr("nullif(id, 0) AS key", "id AS value")
    joined_df = salted_join(
        df, lookup_df, ["key"], "id", how, 20, JoinPartitioning(16, ["key"])
    )
    assert_same_rows(joined_df, null_safe_join(df, lookup_df, ["key"], how))
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(values(partition_sizes_df, "count")) < 400


def test_join_with_aggregate_supports_aqe_skew_splitting(typical, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    keystats_df = typical.keystats().repartition(8)
    skewed_df = keystats_df.selectExpr(
        "id", "hit_count", "IF(id % 3 = 0, NULL, time_stamp) AS stamp"
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("stamp").count(), ["stamp"])
    assert len(joined_df.collect()) == keystats_df.count()
    assert "skew=true" in get_executed_plan(joined_df)
