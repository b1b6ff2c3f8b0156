"""Tests for the results and physical plan of each deterministic query on the sample tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from gavelworks import queries
from gavelworks.queries import estimates, ingest, ingest_sql, lifecycle, reports
from tests.support import assert_matches_sql

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython"
)
NONDETERMINISTIC_QUERIES = ["concurrent_worker_claims"]


def get_deterministic_queries():
    """Yield (query, SQL) params, skipping nondeterministic model and concurrency queries tested elsewhere."""
    for name, query in queries.available().items():
        if (
            query.__module__ != estimates.__name__
            and name not in NONDETERMINISTIC_QUERIES
        ):
            sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Run the selected queries in a thread pool, since a single query leaves most cores idle."""

    def run_query(query):
        df = query(spark, data_dir)
        return df, df.toArrow()

    selected_tests = (
        item for item in request.session.items if "started" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        selected_queries = (item.callspec.params["query"] for item in selected_tests)
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("query", "sql"), list(get_deterministic_queries()))
def test_query_matches_reference_sql(started, duck, plan_of, query, sql):
    df, arrow_table = started[query].result()
    assert_matches_sql(arrow_table, duck, sql)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan_of(df))


def test_ingest_cycle_matches_reference_sql_without_broadcast_joins(
    spark, data_dir, duck, large_tables
):
    result_df = ingest.ingest_cycle(spark, data_dir)
    assert_matches_sql(result_df.toArrow(), duck, ingest_sql.INGEST_CYCLE)


def test_daily_run_stats_pushes_down_lookback_filter_and_prunes_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(reports.daily_run_stats(spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(start_time", plan)
    assert "error_summary" not in plan


def test_abandoned_report_pushes_down_lane_filter(spark, data_dir, plan_of):
    plan = plan_of(reports.abandoned_report(spark, data_dir, "XA", "senate"))
    assert re.search(
        r"PushedFilters: .*EqualTo\(state,XA\), EqualTo\(source,senate\)", plan
    )


def test_work_queue_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 1000, Partial" in plan_of(
        lifecycle.work_queue(spark, data_dir)
    )
