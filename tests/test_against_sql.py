"""Check that every query with an exact, deterministic result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from orderloom.directory import PACKAGES, get_package_queries
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, configured

QUERIES_WITH_REFERENCE_SQL = {
    name: (query, sql)
    for package in PACKAGES
    if find_spec(module := f"orderloom.{package}.duckdb_sql")
    for name, query in get_package_queries(package).items()
    if (sql := getattr(import_module(module), name.upper(), None))
}


@pytest.fixture(scope="module", params=["small_shop", "awkward_shop", "empty_shop"])
def comparisons(request, spark):
    """Run selected comparisons on one dataset concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def check_query(name):
        query, sql = QUERIES_WITH_REFERENCE_SQL[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    settings = LARGE_DATA_SETTINGS if request.param == "awkward_shop" else {}
    with configured(spark, settings), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
