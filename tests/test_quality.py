"""Tests for the output tables of the data quality jobs and the issues they detect."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

from orderloom.analytics.refunds import book_refunds
from orderloom.operators.enrich import enrich
from orderloom.quality import keys, spelling, values
from orderloom.quality.returns_sheet import audit_entries
from orderloom.schema import RETURNS_LOG_SCHEMA
from orderloom.sources import shop
from tests.support import (
    assert_same_rows,
    make_changes_df,
    make_df,
    make_order,
    make_orders_df,
    records_moved,
    collect_rows,
    collect_row_strings,
)


def test_keyed_load_deduplicates_ids_across_runs(spark, tmp_path):
    def load(*rows):
        paths = str(tmp_path / "orders"), str(tmp_path / "conflicts")
        tables = keys.load_keyed(make_orders_df(spark, rows), *paths)
        return [
            sorted(collect_row_strings(df.select("order_id", "units", "copies")))
            for df in tables
        ]

    first_batch = [
        make_order(order_id="A"),
        make_order(order_id="B"),
        make_order(order_id="B"),
    ]
    first_batch += [
        make_order(order_id=order_id, units=units)
        for order_id in ("C", None)
        for units in (1, 2)
    ]
    expected_orders = ["A,1,1", "B,1,2", "NULL,1,1", "NULL,2,1"]
    expected_conflicts = ["C,1,1", "C,2,1"]
    assert load(*first_batch) == [expected_orders, expected_conflicts]
    assert load(*reversed(first_batch)) == [expected_orders, expected_conflicts]

    second_batch = [make_order(order_id=order_id, units=9) for order_id in "ACZ"]
    assert load(*second_batch) == [
        [*expected_orders, "Z,9,1"],
        ["A,9,1", *expected_conflicts, "C,9,1"],
    ]


def test_keyed_load_shuffles_ids_and_full_rows_once(
    spark, medium_shop, tmp_path, as_if_large
):
    orders_df = shop.orders(spark, medium_shop)

    def load(subdir, **options):
        paths = str(tmp_path / subdir / "orders"), str(tmp_path / subdir / "conflicts")
        with records_moved(spark) as metrics:
            tables = keys.load_keyed(orders_df, *paths, **options)
        return metrics["shuffled"] / orders_df.count(), tables

    shuffle_ratio, tables = load("shuffled", max_broadcast_bytes=0)
    assert 1 < shuffle_ratio < 2.2
    shuffle_ratio, broadcast_tables = load("broadcast")
    assert shuffle_ratio < 1.2
    for shuffled_df, broadcast_df in zip(tables, broadcast_tables):
        assert_same_rows(collect_rows(shuffled_df), collect_rows(broadcast_df))


def test_unbookable_refunds_are_quarantined_with_a_reason(spark, tmp_path):
    logged_at = datetime(2024, 2, 1)
    entries = [
        (1, "O1", logged_at, None, 1),
        (2, None, logged_at, None, 1),
        (3, "O1", logged_at),
        (4, "O1", None, "", 1),
    ]
    paths = str(tmp_path / "ledger"), str(tmp_path / "unbooked")
    input_dfs = make_orders_df(spark, [make_order()]), make_df(
        spark, entries, RETURNS_LOG_SCHEMA
    )
    ledger_df, unbooked_df = book_refunds(*input_dfs, *paths)
    assert collect_row_strings(ledger_df) == ["1,O1,2024-01,2024-02,1,100.00"]
    assert sorted(collect_row_strings(unbooked_df.select("entry_id", "problem"))) == [
        "2,no_refundable_order",
        "3,no_units",
        "4,no_time",
    ]


def test_each_row_is_either_valid_or_quarantined(spark, awkward_shop, tmp_path):
    orders_df = shop.orders(spark, awkward_shop)
    valid_df, quarantined_df = values.split_by_validity(
        orders_df, str(tmp_path / "ok"), str(tmp_path / "bad")
    )
    assert not valid_df.isEmpty()
    assert_same_rows(
        collect_rows(valid_df.union(quarantined_df.drop("failed_checks"))),
        collect_rows(orders_df),
    )


def test_spelling_standardization_changes_only_labels(spark, awkward_shop):
    orders_df = shop.orders(spark, awkward_shop)
    spelling_map_df = spelling.build_spelling_map(orders_df)
    standard_values = {
        (column, raw): standard
        for column, raw, standard, _ in collect_rows(spelling_map_df)
    }
    expected = [
        tuple(
            standard_values.get(cell, cell[1]) for cell in zip(orders_df.columns, row)
        )
        for row in collect_rows(orders_df)
    ]
    assert Counter(expected) != Counter(collect_rows(orders_df))
    assert_same_rows(
        collect_rows(spelling.standardize_spellings(orders_df, spelling_map_df)),
        expected,
    )


def test_spelling_standardization_is_idempotent(spark, awkward_shop):
    orders_df = shop.orders(spark, awkward_shop)
    standardized_df = spelling.standardize_spellings(
        orders_df, spelling.build_spelling_map(orders_df)
    )
    assert (
        spelling.build_spelling_map(standardized_df)
        .filter("raw_value != standard_value")
        .isEmpty()
    )


def test_suspect_revenue_is_attributed_to_first_failed_check_only(spark):
    valid = make_order()
    invalid = make_order(order_id="O2", units=-3, unit_price=Decimal(1000))
    mispriced = make_order(order_id="O3", unit_price=Decimal(1))
    orders_df = enrich(
        make_orders_df(spark, [valid] * 3 + [invalid] * 2 + [mispriced] * 2)
    )
    assert collect_row_strings(values.summarize_suspect_revenue(orders_df)) == [
        "2024-01,-5698.00,-6000.00,2.00,200.00,100.00"
    ]


def test_audit_reports_all_failed_checks_per_entry(spark):
    before_order = datetime(2024, 1, 14, 23, 59)
    on_order_date = datetime(2024, 1, 15)
    entries = [
        (1, "O1", on_order_date, "damaged", 1),
        (2, " o1", before_order, "damaged", 2),
        (3, "O9", on_order_date, "damaged", 1),
        (4, " ", on_order_date, "damaged", 1),
    ]
    returns_log_df = make_df(spark, entries, RETURNS_LOG_SCHEMA)
    flagged_df = audit_entries(
        make_orders_df(spark, [make_order()]),
        make_changes_df(spark, []),
        returns_log_df,
    )
    assert dict(collect_rows(flagged_df.select("entry_id", "flaws"))) == {
        2: "before_order,too_many_units,logged_again",
        3: "unknown_order",
        4: "incomplete",
    }
