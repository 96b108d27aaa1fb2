"""Tests that every query with a reference SQL statement returns the same rows as that statement.

Each query runs on the sample extracts, on edge-case extracts using the large-input plans, and
on empty extracts.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from chartlake.queries import all_queries, get_query_sql
from tests.support import assert_same_rows, large_input_plans, run_sql

SQL_QUERIES = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def finished(request, spark):
    """Run the selected queries concurrently. Return the data directory and completed futures by name."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    query_names = [case["name"] for case in cases if case["finished"] == request.param]

    def run_query(name):
        return SQL_QUERIES[name](spark, data_dir).toArrow()

    plan_context = large_input_plans() if request.param == "awkward" else nullcontext()
    with plan_context, ThreadPoolExecutor(max_workers=5) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(finished, name):
    data_dir, futures = finished
    assert_same_rows(
        futures[name].result(), run_sql(data_dir, get_query_sql(SQL_QUERIES[name]))
    )
