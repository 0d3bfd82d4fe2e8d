"""Test that each query matches its DuckDB reference SQL, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from fairskies.queries.catalog import all_queries
from tests.comparing import assert_tables_equal, run_sql

QUERIES = all_queries()


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]

ORDER_DEPENDENT = [
    "describe_histories",
    "histogram_by_city",
    "archive_revisions",
    "coordinate_changes",
    "forecast_revisions",
]


def compare(spark, name: str, data_dir: str) -> None:
    assert_tables_equal(
        QUERIES[name](spark, data_dir), run_sql(_get_reference_sql(name), data_dir)
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request) -> dict[str, Future]:
    """Run the selected comparisons on one set of tables concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, spark, name, data_dir) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ORDER_DEPENDENT)
def test_sliced_plan_matches_reference_sql(spark, sample_dir, tiny_slices, name):
    compare(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_accepts_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        19 if name == "approx_describe_histories" else 0
    )
