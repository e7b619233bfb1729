"""Tests for analytics queries on small inputs whose results are easy to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

from orderloom.analytics import alerts, customers, products, sales
from orderloom.operators.enrich import enrich
from tests.support import make_order, make_orders_df, collect_row_strings


def test_day_without_orders_and_duplicate_import_trigger_alerts(spark):
    counts_by_day = dict.fromkeys(range(70), 20) | {10: 0, 60: 0, 61: 41, 62: 40}
    days = [
        date(2024, 1, 1) + timedelta(n)
        for n, count in counts_by_day.items()
        for _ in range(count)
    ]
    alerts_df = alerts.volume_alerts(
        make_orders_df(spark, [make_order(date=day) for day in days])
    )
    assert sorted(collect_row_strings(alerts_df)) == [
        "North,2024-03-01,0,20.00,drop,-20.00",
        "North,2024-03-02,41,20.00,surge,21.00",
    ]


def test_low_volume_region_dropping_to_zero_triggers_alert(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(58) if n != 56] * 4
    alerts_df = alerts.volume_alerts(
        make_orders_df(spark, [make_order(date=day) for day in days])
    )
    assert collect_row_strings(alerts_df) == ["North,2024-02-26,0,4.00,drop,-4.00"]


def test_customer_flows_track_new_retained_churned_and_reactivated(spark):
    orders = make_orders_df(
        spark, [make_order(date=date(2024, month, 9)) for month in (1, 2, 2, 5)]
    )
    assert sorted(collect_row_strings(customers.customer_flows(orders))) == [
        "2024-01,1,0,0,0",
        "2024-02,0,1,0,0",
        "2024-03,0,0,0,1",
        "2024-05,0,0,1,0",
    ]


def test_revenue_bridge_separates_volume_price_new_and_lost_product_effects(spark):
    prior_date = date(2023, 6, 1)
    current_date = date(2024, 6, 1)
    rows = [
        make_order(date=prior_date, units=2),
        make_order(date=current_date, units=3, unit_price=Decimal(110)),
        make_order(date=prior_date, product_name="Dropped", units=4),
        make_order(date=current_date, product_name="Launched", units=5),
    ]
    bridge = sales.revenue_bridge(enrich(make_orders_df(spark, rows)))
    assert collect_row_strings(bridge) == [
        "Home,2024,100.00,30.00,500.00,-400.00,230.00"
    ]


def test_reverted_price_starts_new_period(spark):
    prices = [(1, 10), (5, 10), (5, 10), (5, 1), (6, 12), (9, 10)]
    rows = [
        make_order(date=date(2024, 1, day), unit_price=Decimal(price))
        for day, price in prices
    ]
    assert sorted(
        collect_row_strings(products.price_history(make_orders_df(spark, rows)))
    ) == [
        "P1,2024-01-01,2024-01-06,10.0000,2",
        "P1,2024-01-06,2024-01-09,12.0000,1",
        "P1,2024-01-09,NULL,10.0000,1",
    ]


def test_identity_groups_link_renamed_and_relisted_products_within_category(spark):
    listings = [("C", "Lamp"), ("B", "Lamp"), ("B", "Lamp II"), ("A", "Lamp II")]
    rows = [
        make_order(product_id=product_id, product_name=name)
        for product_id, name in listings
    ]
    rows.append(make_order(product_id="D", category="Toys"))
    groups = products.identity_groups(make_orders_df(spark, rows))
    assert sorted(collect_row_strings(groups)) == ["A,A,3", "B,A,3", "C,A,3", "D,D,1"]
