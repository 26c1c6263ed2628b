"""Every query that has an SQL specification returns what it says, on generated, odd and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans.queries import full_refresh
from skyledger.ready_made import discover_queries
from skyledger.specs import has_specification
from tests.support.results import assert_same_table, run_sql_specification

QUERIES = {
    name: query for name, query in discover_queries().items() if has_specification(name)
}
DATA_FIXTURES = ("small_data", "odd_data", "empty_data")


@pytest.fixture(scope="module")
def results(request, spark):
    """The pending result of each selected case. Small queries are mostly planning, so several run at once."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_specification.__name__
    ]

    def run(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(run, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_full_refresh_summarises_what_it_loaded(request, spark, results, data):
    data_dir = request.getfixturevalue(data)
    loaded = {
        f"bronze_{feed}": run_sql_specification(f"loaded_{feed}", data_dir)
        for feed in ("weather", "holidays")
    }
    assert_same_table(
        full_refresh(spark, data_dir),
        run_sql_specification("mart_weather_summary", data_dir, **loaded),
    )


@pytest.mark.parametrize("data", DATA_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_specification(request, results, name, data):
    assert_same_table(
        results.pop((name, data)).result(),
        run_sql_specification(name, request.getfixturevalue(data)),
    )
