"""Tests that each query matches its reference SQL, if it has one, on sample tables with edge-case rows added."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, get_reference_sql
from tillhouse.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data):
    """Run the selected comparisons concurrently, since running them serially would leave most cores idle."""
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, odd_data), odd_data, get_reference_sql(name)
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
