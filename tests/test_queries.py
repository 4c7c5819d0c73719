"""Test that queries match their reference SQL and run on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

from keycadence.queries import catalog
from keycadence.queries.sql import has_statement
from tests.support import assert_matches_sql

QUERIES = catalog()
EMPTY_INPUT_ROW_COUNTS = {"create_store_tables": 33, "raw_quality_report": 12}
FLOAT_AGGREGATE_QUERIES = (
    """character_class_metrics daily_report finger_metrics hour_of_week_profile
key_daily_trends key_latency_percentiles key_miss_forecast key_report layout_text_type_totals
lesson_key_reconciliation period_metrics pooled_daily_report pooled_key_report practice_plan
practice_sessions session_fatigue stale_keys text_type_rolling_metrics typist_summary
weak_key_history""".split()
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one small query leaves most cores idle.

    Auto-broadcast is disabled for the `awkward` dataset so that salted joins are covered too.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str, tables: str, folder: str):
        return QUERIES[name](
            no_broadcast_session if tables == "awkward" else spark, folder
        ).toArrow()

    selected_items = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(
                run_query, name, tables, request.getfixturevalue(tables).folder
            )
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
@pytest.mark.parametrize("tables", ["awkward", "typical"])
def test_query_matches_reference_sql(request, results, name, tables):
    assert_matches_sql(
        results[name, tables].result(), name, request.getfixturevalue(tables).folder
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["blank"])
def test_query_runs_on_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
