"""Test that sinks round-trip data and safely handle repeated or interrupted writes."""

import csv
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.period_report import (
    get_latest_quarter_months,
    build_period_report,
)
from orderloom.sinks import csv_files, tables
from orderloom.sinks.month_store import MonthStore
from tests.awkward_shop import NAMES
from tests.support import (
    get_file_mtimes,
    make_df,
    make_order,
    make_orders_df,
    collect_rows,
    collect_row_strings,
)


def read_csv_records(folder):
    """Yield each part file's records, parsed as a non-Spark consumer would read them."""
    for path in sorted(Path(folder).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file))


@pytest.mark.usefixtures("as_if_large")
def test_multi_file_export_preserves_row_order_and_text(spark, tmp_path):
    rows = list(enumerate(NAMES * 5, start=1))
    sorted_df = make_df(spark, rows[::-1], "n int, name string").orderBy("n")
    csv_files.export_results({"names": spark.range(500)}, str(tmp_path))
    paths = csv_files.export_results({"names": sorted_df}, str(tmp_path))

    parts = list(read_csv_records(paths["names"]))
    assert len(parts) > 1
    assert all(part[0] == ["n", "name"] for part in parts)
    assert [(int(n), name) for part in parts for n, name in part[1:]] == rows
    cells_df = csv_files.read_cells(spark, paths).filter("column_name = 'name'")
    expected = {n: name or None for n, name in rows}
    assert dict(collect_rows(cells_df.select("row_no", "cell_text"))) == expected


@pytest.mark.parametrize("rows", [0, 50])
def test_small_export_is_one_file_with_a_header(spark, tmp_path, rows):
    csv_files.write_csv(spark.range(rows).orderBy(F.desc("id")), str(tmp_path))
    assert [len(part) for part in read_csv_records(tmp_path)] == [rows + 1]


def test_replace_append_and_create_if_absent(spark, tmp_path):
    path = str(tmp_path / "table")
    assert tables.create_table_if_absent(spark.range(1), path).count() == 1
    assert tables.create_table_if_absent(spark.range(2), path).count() == 1
    assert tables.append_to_table(spark.range(4), path).count() == 5
    assert tables.replace_table(spark.range(8), path).count() == 8


@pytest.mark.parametrize("write", [tables.replace_table, csv_files.write_csv])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep"


def test_replaces_only_managed_folders_even_after_interrupted_write(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        tables.replace_table(spark.range(1), str(tmp_path / "theirs"))

    managed_path = str(tmp_path / "ours")
    with pytest.raises(OSError, match="stopped"), tables.replacing(spark, managed_path):
        spark.range(3).write.parquet(managed_path)
        raise OSError("stopped")
    assert tables.replace_table(spark.range(1), managed_path).count() == 1
    assert sorted(path.name for path in tmp_path.iterdir()) == ["ours", "theirs"]


def test_save_orders_to_named_table_respects_replace_flag(spark):
    one_order_df = make_orders_df(spark, [make_order()])
    two_orders_df = make_orders_df(spark, [make_order()] * 2)
    assert tables.save_orders(one_order_df, "named_orders", replace=False).count() == 1
    assert tables.save_orders(two_orders_df, "named_orders", replace=False).count() == 1
    assert collect_rows(
        tables.save_orders(two_orders_df, "named_orders")
    ) == collect_rows(two_orders_df)


@pytest.fixture
def store(spark, tmp_path):
    order_dates = [date(2024, 3, 31), date(2024, 4, 1), date(2024, 5, 9), None]
    month_store = MonthStore(spark, str(tmp_path / "months"))
    month_store.replace_all(
        make_orders_df(
            spark, [make_order(date=order_date) for order_date in order_dates]
        )
    )
    return month_store


def test_replace_months_leaves_other_partitions_unchanged(spark, store):
    mtimes_before = get_file_mtimes(store.path)
    store.replace_months(make_orders_df(spark, [make_order(date=date(2024, 4, 2))] * 2))

    replaced_files = mtimes_before.items() - get_file_mtimes(store.path).items()
    assert [path.parent.name for path, _ in replaced_files] == ["month=2024-04"]
    assert (store.read().count(), store.read(["2024-04", None]).count()) == (5, 3)


def test_period_report_prunes_partitions_outside_period(store):
    for path in get_file_mtimes(f"{store.path}/month=2024-03"):
        path.write_text("deliberately not Parquet")
    assert sorted(
        collect_row_strings(
            build_period_report(store, get_latest_quarter_months(store))
        )
    ) == [
        "2024-04,North,1,100.00,90.00",
        "2024-05,North,1,100.00,90.00",
    ]
