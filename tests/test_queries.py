"""Compare catalog queries with their reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import getmodule

import pytest
from pyspark import inheritable_thread_target

from custlens.queries.catalog import all_queries
from tests.support import assert_same_table, run_sql, watching_plans

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(getmodule(query), f"{name.upper()}_SQL", None))
}
DATA_DIR_FIXTURES = ("small_dir", "awkward_dir", "empty_dir")

# Queries with no reference SQL that still return rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_outlier_limits": 3,
    "approx_distinct_counts": 1,
    "frequency_calibration": 8,
    "top_customer_share": 1,
}


def refuse_unscalable(plan: str) -> None:
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Small queries mostly wait, so they run concurrently."""

    @inheritable_thread_target(spark)
    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with watching_plans(spark, refuse_unscalable), ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(SQL_STATEMENTS[name], request.getfixturevalue(folder))
    actual = results[name, folder].result()
    assert_same_table(actual, expected)
    assert actual.num_rows or folder == "empty_dir"


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_reference_sql_handles_empty_tables(results, name, folder):
    actual = results[name, folder].result()
    assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
