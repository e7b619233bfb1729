"""Tests for CSV order ingestion. All input lines, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from orderloom.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderloom.sources import text_lines
from orderloom.sources.conform import conform_orders, read_orders_csv
from orderloom.sources.csv_load import LoadReport, load_orders
from orderloom.sources.text_lines import read_lines
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    make_csv_line,
    make_order,
    make_orders_df,
    records_moved,
    collect_rows,
    collect_row_strings,
    write_export,
)

DEFAULT_ROW = tuple(make_order().values())


def reverse_fields(line):
    return ",".join(reversed(line.split(",")))


def test_load_accounts_for_every_line_and_overwrites_table(spark, tmp_path):
    table_path = str(tmp_path / "orders")
    rejects_path = str(tmp_path / "refused")
    load_orders(
        spark,
        write_export(tmp_path / "old.csv", make_csv_line(), '"'),
        table_path,
        rejects_path,
    )
    line_with_note = make_csv_line(order_id="A") + ',"thanks, all"'
    lines = [line_with_note, "", "B,2024-01-01", make_csv_line() + ",x,y", '"']
    write_export(tmp_path / "new" / "a.csv", *lines, header=CSV_HEADER + ",gift_note")
    write_export(tmp_path / "new" / "b.csv", make_csv_line(), header=CSV_HEADER.title())

    report = load_orders(spark, str(tmp_path / "new"), table_path, rejects_path)

    assert report == LoadReport(loaded_rows=2, refused_files=1, refused_lines=3)
    loaded_df = spark.read.parquet(table_path).select(
        "line_no", "order_id", "units", "extra_columns"
    )
    assert sorted(collect_rows(loaded_df)) == [
        (2, "A", 1, [{"name": "gift_note", "value": "thanks, all"}]),
        (4, "B", None, [{"name": "gift_note", "value": None}]),
    ]
    assert sorted(
        collect_row_strings(
            spark.read.parquet(rejects_path).select("line_no", "problem")
        )
    ) == [
        "1,bad_header",
        "2,bad_header",
        "5,malformed_line",
        "6,malformed_line",
    ]


def test_load_counts_failed_casts_and_retains_raw_lines(spark, tmp_path):
    invalid_line = make_csv_line(date="2025-02-30", units="2.5", discount="NA")
    csv_path = write_export(
        tmp_path / "orders.csv", invalid_line, make_csv_line(), "short"
    )
    report = load_orders(
        spark, csv_path, str(tmp_path / "orders"), str(tmp_path / "refused")
    )
    assert report == LoadReport(
        loaded_rows=3, refused_files=0, refused_lines=0, bad_values=2
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "refused")).drop("source_file")
    ) == [(2, "bad_value", invalid_line, ["date", "units"])]


def test_lenient_load_shuffles_only_records_that_cross_a_split(
    spark, configure, tmp_path
):
    csv_path = write_export(
        tmp_path / "orders.csv", *[make_csv_line(product_name='"a\nb"')] * 5000
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    table_path = str(tmp_path / "orders")
    rejects_path = str(tmp_path / "refused")
    with records_moved(spark) as metrics:
        report = load_orders(spark, csv_path, table_path, rejects_path, lenient=True)
    assert report == LoadReport(loaded_rows=5000, refused_files=0, refused_lines=0)
    assert metrics["shuffled"] < 100


@pytest.mark.parametrize(
    ("split_bytes", "few_splits"), [(17, True), (300, True), (300, False)]
)
def test_records_do_not_depend_on_splits_or_batches(
    spark, configure, monkeypatch, tmp_path, as_if_large, split_bytes, few_splits
):
    max_lines, rng, expected = 6, random.Random(7), []
    monkeypatch.setattr(text_lines, "MAX_RECORD_LINES", max_lines)
    monkeypatch.setattr(text_lines, "fits_broadcast", lambda _: few_splits)
    line_variants = [b"plain", b"", b"cr\r", b'"a","b"', b"\xff\xfe", b'x,"y', b'z"\r']
    for n, header_lines in enumerate(
        [[b"h"], [b'"h', b"i", b'j"'], [b'"h', *[b"open"] * 20]]
    ):
        path = tmp_path / f"{n}.csv"
        lines = header_lines + rng.choices(line_variants, k=120)
        path.write_bytes(b"\n".join(lines) + b"\n")
        records, open_quote_line = {}, None
        for line_no, line in enumerate(lines, 1):
            is_continuation = open_quote_line and line_no - open_quote_line < max_lines
            records.setdefault(
                open_quote_line if is_continuation else line_no, []
            ).append(line)
            if line.count(b'"') % 2:
                open_quote_line = None if open_quote_line else line_no
        for line_no, parts in records.items():
            expected.append((path.name, line_no, b"\n".join(parts).removesuffix(b"\r")))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
    )

    files = text_lines.TextFiles(text_lines.scan_lines(spark.read, str(tmp_path)))
    file_name = F.substring_index("source_file", "/", -1)
    line_bytes = F.col("line_text").cast("binary")
    assert_same_rows(
        collect_rows(files.records().select(file_name, "line_no", line_bytes)), expected
    )
    first_records = collect_rows(
        files.first_records().select(file_name, "line_no", line_bytes)
    )
    assert_same_rows(first_records, [record for record in expected if record[1] == 1])


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    for file_name, line_count in {"long": 5000, "short": 3}.items():
        (tmp_path / file_name).write_text(
            "\n".join(str(n) for n in range(1, line_count + 1))
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    lines = collect_rows(
        read_lines(spark, str(tmp_path)).select("line_no", "line_text")
    )
    assert len(lines) == 5003
    assert all(str(line_no) == text for line_no, text in lines)


def test_lazy_scan_resolves_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    line = reverse_fields(make_csv_line()).replace("Lamp", '"Kite, 12""\nwide"') + ",x"
    path = write_export(
        tmp_path / "orders.csv", line, header=reverse_fields(CSV_HEADER) + ",gift.note"
    )
    orders_df = read_orders_csv(spark, path, multi_line=True)
    assert orders_df.columns == [*ORDER_COLUMNS, "gift.note"]
    assert collect_rows(orders_df) == [
        (*make_order(product_name='Kite, 12"\nwide').values(), "x")
    ]


def test_lazy_scan_fails_on_inconsistent_column_order(spark, tmp_path):
    write_export(tmp_path / "a.csv", make_csv_line())
    write_export(
        tmp_path / "b.csv",
        reverse_fields(make_csv_line()),
        header=reverse_fields(CSV_HEADER),
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_orders_csv(spark, str(tmp_path)).collect()


def test_conform_orders_casts_by_name_and_reports_missing_columns(spark):
    orders_df = make_orders_df(spark, [make_order()])
    mistyped_df = orders_df.withColumns(
        {"unit_price": F.lit(100.0), "date": F.lit("2024-01-15")}
    )
    conformed_df = conform_orders(mistyped_df.select(*reversed(ORDER_COLUMNS)))
    assert conformed_df.schema.simpleString() == ORDER_SCHEMA.simpleString()
    assert collect_rows(conformed_df) == [DEFAULT_ROW]
    with pytest.raises(ValueError, match="region, units"):
        conform_orders(orders_df.drop("units", "region"))
