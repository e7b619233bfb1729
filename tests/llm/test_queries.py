"""Check that built-in corpus queries match their reference SQL and run on edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.directory import get_package_queries
from orderloom.llm import duckdb_sql
from orderloom.llm.__main__ import main
from orderloom.scratch import OUTPUT_SETTING
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    configured,
    collect_rows,
)

QUERIES = get_package_queries("llm")


@pytest.fixture(scope="module", params=["corpus", "awkward_corpus", "empty_corpus"])
def runs(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def check_query(name):
        result = QUERIES[name](spark, data_dir)
        if sql := getattr(duckdb_sql, name.upper(), None):
            assert_matches_sql(result, sql, data_dir)
        else:
            assert bool(collect_rows(result)) == (request.param != "empty_corpus")

    settings = LARGE_DATA_SETTINGS if request.param == "awkward_corpus" else {}
    with configured(spark, settings), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_query, name) for name in QUERIES}


@pytest.mark.parametrize("name", QUERIES)
def test_query(runs, name):
    runs[name].result()


def test_cli_writes_result_and_retains_archives(spark, awkward_corpus, tmp_path):
    output = str(tmp_path / "records")
    with configured(spark, {OUTPUT_SETTING: ""}):
        main(
            [
                "archived_pages",
                "--data",
                awkward_corpus,
                "--output",
                output,
                f"--keep={tmp_path}",
            ]
        )
    assert spark.read.parquet(output).count() == 10
    assert list(tmp_path.glob("archives/*.warc.gz"))
