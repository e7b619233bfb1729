"""Tests for merges, the incremental trend and version history with out-of-order change feeds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom.changes import duckdb_sql, history, queries
from orderloom.changes.merge import merge_changes
from orderloom.changes.monthly_trend import MonthlyTrend
from orderloom.operators.enrich import enrich
from orderloom.sinks.month_store import MonthStore
from orderloom.sources import shop
from tests.support import (
    assert_matches_sql,
    change,
    make_changes_df,
    executed_plan,
    get_file_mtimes,
    make_order,
    make_orders_df,
    collect_row_strings,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))

STORED_ORDERS = [
    make_order(order_id="quiet", date=JANUARY),
    make_order(order_id="moved", date=FEBRUARY),
    make_order(order_id="moved", date=FEBRUARY, units=2),
    make_order(order_id="cancelled", date=MARCH),
    make_order(order_id=None, date=MARCH),
]
CHANGE_FEED = [
    change(1, "update", "2026-01-01 09:00", order_id="moved", date=None),
    change(2, "update", "2026-02-01 09:00", order_id="moved", date=APRIL),
    change(3, "delete", "2026-01-01 09:00", order_id="cancelled"),
    change(4, "delete", "2026-01-01 09:00", order_id="unknown"),
    change(5, "delete", "2026-01-01 09:00", order_id="revived"),
    change(6, "update", "2026-01-01 09:00", order_id="revived", date=APRIL),
]
EXPECTED_MERGED_ROWS = [
    "NULL,2024-03",
    "moved,2024-04",
    "quiet,2024-01",
    "revived,2024-04",
]


@pytest.fixture
def store(spark, tmp_path):
    month_store = MonthStore(spark, str(tmp_path / "orders"))
    month_store.replace_all(make_orders_df(spark, STORED_ORDERS))
    return month_store


def read_store_rows(store):
    return sorted(collect_row_strings(store.read().select("order_id", "month")))


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, store):
    january_mtimes = get_file_mtimes(f"{store.path}/month=2024-01")
    for merge_id in (0, 0, 1):
        merge_changes(store, make_changes_df(spark, CHANGE_FEED * 2), merge_id)
        assert read_store_rows(store) == EXPECTED_MERGED_ROWS
    assert get_file_mtimes(f"{store.path}/month=2024-01") == january_mtimes


def test_merge_retry_recovers_from_failure_after_partition_delete(
    spark, store, monkeypatch
):
    def delete_partition_and_fail(_):
        store.empty_month("2024-03")
        raise OSError("storage is gone")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(store, "replace_months", delete_partition_and_fail)
        merge_changes(store, make_changes_df(spark, CHANGE_FEED), merge_id=0)
    merge_changes(store, make_changes_df(spark, CHANGE_FEED), merge_id=0)
    assert read_store_rows(store) == EXPECTED_MERGED_ROWS


def test_replaying_old_merge_does_not_overwrite_newer_merge(spark, store):
    merge_changes(store, make_changes_df(spark, CHANGE_FEED[:1]), merge_id=0)
    merge_changes(store, make_changes_df(spark, CHANGE_FEED[1:]), merge_id=1)
    merge_changes(store, make_changes_df(spark, CHANGE_FEED[:1]), merge_id=0)
    assert read_store_rows(store) == EXPECTED_MERGED_ROWS


def test_trend_writes_only_months_changed_by_batch(spark, tmp_path):
    def get_written_months(batch_id):
        batch = spark.read.parquet(
            str(tmp_path / "months" / "changes" / f"batch={batch_id}")
        )
        return sorted(collect_row_strings(batch.select("month")))

    for batch_id, batch in [
        (0, CHANGE_FEED[1:2]),
        (0, CHANGE_FEED[1:2]),
        (1, CHANGE_FEED[:2]),
        (2, CHANGE_FEED[2:4]),
    ]:
        trend = MonthlyTrend(make_orders_df(spark, STORED_ORDERS), str(tmp_path))
        trend.apply(batch_id, make_changes_df(spark, batch))

    assert [get_written_months(n) for n in range(3)] == [
        ["2024-02", "2024-04"],
        [],
        ["2024-03"],
    ]
    assert collect_row_strings(trend.read()) == [
        "2024-01,1,100.00,90.00,0.00",
        "2024-03,0,100.00,90.00,0.00",
        "2024-04,1,100.00,90.00,0.00",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_history_matches_sql_when_skewed_orders_span_tasks(spark, awkward_shop):
    versions = enrich(
        history.build_order_versions(shop.changes(spark, awkward_shop), window_rows=3)
    )
    version_columns = ["order_id", "version", "change_id", "valid_from", "valid_to"]
    result = versions.select(*version_columns, "revenue", "is_returned")
    assert_matches_sql(result, duckdb_sql.ORDER_VERSION_HISTORY, awkward_shop)


def test_monthly_batch_pushes_down_date_filters(
    spark, configure, small_shop, monkeypatch
):
    batches = []
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(
        MonthlyTrend, "apply", lambda _, batch_id, df: batches.append(df)
    )
    queries.monthly_incremental_refresh(spark, small_shop)
    pushed_filters = executed_plan(batches[0]).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(received_at,2026-01-01T00:00)" in pushed_filters
    assert "LessThan(received_at,2026-02-01T00:00)" in pushed_filters


def test_as_of_returns_point_in_time_snapshot(spark):
    versions = history.build_order_versions(make_changes_df(spark, CHANGE_FEED))

    def get_snapshot(timestamp):
        orders = history.as_of(versions, F.lit(timestamp).cast("timestamp_ntz"))
        return sorted(collect_row_strings(orders.select("order_id", "date")))

    assert get_snapshot("2026-01-01 08:59") == []
    assert get_snapshot("2026-01-01 09:00") == ["moved,NULL", "revived,2024-04-01"]
    assert get_snapshot("2026-02-01 09:00") == [
        "moved,2024-04-01",
        "revived,2024-04-01",
    ]


def test_restatements_track_orders_moved_between_months(spark):
    restated = history.monthly_restatements(
        make_orders_df(spark, STORED_ORDERS), make_changes_df(spark, CHANGE_FEED)
    )
    assert sorted(collect_row_strings(restated)) == [
        "2024-01,2026-01,1,100.00,0.00",
        "2024-01,2026-02,1,100.00,0.00",
        "2024-02,2026-01,0,0.00,-300.00",
        "2024-02,2026-02,0,0.00,0.00",
        "2024-03,2026-01,1,100.00,-100.00",
        "2024-03,2026-02,1,100.00,0.00",
        "2024-04,2026-01,1,100.00,100.00",
        "2024-04,2026-02,2,200.00,100.00",
        "NULL,2026-01,1,100.00,100.00",
        "NULL,2026-02,0,0.00,-100.00",
    ]
