"""End-to-end tests for each CLI command."""

import pytest

from orderloom.cli import main
from orderloom.directory import get_all_queries
from orderloom.scratch import OUTPUT_SETTING
from tests.support import (
    CSV_HEADER,
    change,
    make_changes_df,
    make_csv_line,
    make_order,
    make_orders_df,
    write_export,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_query(run):
    described = {
        line.split()[0] for line in run("list").splitlines() if len(line.split()) > 2
    }
    assert described == get_all_queries().keys()


def test_refresh_output_is_queryable_with_sql(run, tmp_path):
    export = write_export(tmp_path / "orders.csv", make_csv_line(units=3))
    output = tmp_path / "out"
    assert "Loaded 1 rows" in run(
        "refresh", "--input", export, "--output", output, "--no-charts"
    )
    assert (output / "report").exists()
    assert not (output / "charts").exists()
    statement = "SELECT net_revenue FROM orders_enriched"
    assert "290.00" in run("sql", statement, "--orders", output / "orders")


def test_lenient_refresh_with_custom_null_markers_writes_named_table(
    spark, run, tmp_path
):
    line = (
        make_csv_line(units="2.0", date="2024-01-04 10:00:00", region="NA", city="-")
        + ",Thanks"
    )
    export = write_export(
        tmp_path / "orders.csv", line, header=f"{CSV_HEADER},gift_note"
    )
    options = (
        "--lenient",
        "--table",
        "typed_orders",
        "--null-markers=-",
        "--no-charts",
    )
    run("refresh", "--input", export, "--output", tmp_path / "out", *options)
    statement = "SELECT month, revenue, region, city, gift_note FROM orders_enriched"
    stdout = run("sql", statement, "--orders", tmp_path / "out" / "orders").replace(
        " ", ""
    )
    assert "|2024-01|200.00|NA|NULL|Thanks|" in stdout
    assert spark.table("typed_orders").first().gift_note == "Thanks"


def test_query_prints_or_writes_results_without_overwriting(
    spark, run, small_shop, tmp_path
):
    assert "Total Orders" in run("query", "kpi_table", "--data", small_shop)
    write_args = (
        "query",
        "top_products",
        "--data",
        small_shop,
        "--output",
        tmp_path / "top",
    )
    run(*write_args)
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(*write_args)


def test_malformed_export_does_not_overwrite_orders(spark, run, tmp_path):
    make_orders_df(spark, [make_order()]).write.parquet(
        str(tmp_path / "out" / "orders")
    )
    export = write_export(
        tmp_path / "orders.csv", make_csv_line(), header="made,up,header"
    )
    with pytest.raises(SystemExit, match="Refused 1 lines"):
        run(
            "refresh",
            "--input",
            export,
            "--output",
            tmp_path / "out",
            "--max-refused-lines",
            0,
        )
    assert spark.read.parquet(str(tmp_path / "out" / "orders")).count() == 1


def test_query_retains_tables_and_is_idempotent(spark, run, awkward_shop, tmp_path):
    counts = []
    for _ in range(2):
        run("query", "orders_keyed_load", "--data", awkward_shop, "--keep", tmp_path)
        spark.conf.unset(OUTPUT_SETTING)
        counts.append(spark.read.parquet(str(tmp_path / "keyed" / "orders")).count())
    assert counts[0] == counts[1] > 0


def test_merge_initializes_store_only_once(spark, run, tmp_path):
    make_orders_df(spark, [make_order()]).write.parquet(str(tmp_path / "orders"))
    path_args = ("--store", tmp_path / "store", "--orders", tmp_path / "orders")
    for n in (1, 2):
        path = str(tmp_path / f"changes-{n}")
        make_changes_df(
            spark, [change(n, "insert", "2026-01-01", order_id=path)]
        ).write.parquet(path)
        assert f"holds {n + 1} rows" in run(
            "merge", *path_args, "--changes", path, "--id", n
        )


def test_stream_processes_pending_changes(spark, run, tmp_path):
    orders = str(tmp_path / "orders")
    inbox = str(tmp_path / "inbox")
    make_orders_df(spark, [make_order(order_id="O0")]).write.parquet(orders)
    make_changes_df(spark, [change(1, "insert", "2026-01-01", units=4)]).write.parquet(
        inbox
    )
    path_args = ("--inbox", inbox, "--folder", tmp_path / "job")
    assert "500.00" in run("stream", "kpis", *path_args, "--orders", orders)
    with pytest.raises(SystemExit, match="--returns-inbox"):
        run("stream", "return-matches", *path_args)


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "--data", "anywhere")
