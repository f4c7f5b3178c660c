"""Compare every query that has an exact SQL equivalent with that reference SQL run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from reelsift.queries import all_queries
from reelsift.storage.scratch import materialize
from tests.datasets import write_tables
from tests.support import assert_same_rows, run_sql


def _find_queries_with_reference_sql() -> dict[str, tuple]:
    """Find queries that have a SQL statement of the same name in their sibling `_sql` module."""
    queries = {}
    for name, query in all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            queries[name] = query, sql
    return queries


QUERIES_WITH_REFERENCE_SQL = _find_queries_with_reference_sql()


def _assert_query_matches_sql(spark, folder: str, name: str):
    query, sql = QUERIES_WITH_REFERENCE_SQL[name]
    result = query(spark, folder)
    expected = run_sql(folder, sql)
    assert result.columns == [column[0] for column in expected.description]
    expected_rows = expected.fetchall()
    assert_same_rows(result.collect(), expected_rows)
    return expected_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir) -> dict[str, Future]:
    """Run the selected tests' comparisons in a thread pool, since each mostly waits for Spark."""
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(_assert_query_matches_sql, spark, sample_dir, name)
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result()


def test_plan_check_covers_materialized_dataframes(spark):
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_audit",
        "global_rating_stats",
        "hybrid_from_saved_state",
        "fold_in_recommend",
        "hybrid_weight_sweep",
        "candidate_recall_ceiling",
        "stream_hit_monitor",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    _assert_query_matches_sql(spark, write_tables(tmp_path), name)


@pytest.mark.parametrize(
    "name",
    [
        "item_neighbors_refresh",
        "hybrid_from_saved_state",
        "fold_in_recommend",
        "stream_hit_monitor",
        "stream_top_k",
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, tastes_dir, tight_limits, name
):
    _assert_query_matches_sql(spark, tastes_dir, name)


def test_csv_ingest_matches_reference_sql_without_broadcast(
    spark, sample_dir, tight_limits
):
    _assert_query_matches_sql(spark, sample_dir, "ratings_csv_ingest")
