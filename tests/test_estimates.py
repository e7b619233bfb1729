"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter
from datetime import date
from itertools import combinations
from math import ceil, floor, sqrt

from orderloom.estimates import queries, sample
from orderloom.functions.duckdb_sql import ENRICHED
from orderloom.sources import shop
from tests.support import (
    index_by_key,
    make_order,
    make_orders_df,
    collect_rows,
    collect_sql_rows,
    collect_row_strings,
)


def is_close(estimate, truth, size=None):
    return abs(estimate - truth) <= max(2, 0.05 * (truth if size is None else size))


def test_distinct_orders_and_customers(spark, any_shop):
    dimensions = {"all": "NULL", "month": "month", "region": "region"}
    dimensions["customer_segment"] = "customer_segment"
    sql = " UNION ALL ".join(
        f"""SELECT '{name}', {value}, count(*), count(DISTINCT order_id),
            count(DISTINCT customer_id) FROM {ENRICHED} {"GROUP BY 2" * (name != "all")}"""
        for name, value in dimensions.items()
    )
    exact = index_by_key(collect_sql_rows(sql, any_shop), 2)
    estimated = index_by_key(
        collect_rows(queries.approx_kpi_counts(spark, any_shop)), 2
    )

    assert estimated.keys() == exact.keys()
    for group, (n_rows, *counts) in exact.items():
        assert estimated[group][0] == n_rows
        for estimate, exact_count in zip(estimated[group][1:], counts):
            assert is_close(estimate, exact_count)
            assert (estimate == 0) == (exact_count == 0)


def test_active_customers(spark, any_shop):
    sql = """
        WITH visits AS (
            FROM (SELECT DISTINCT region, date, customer_id FROM shop_orders)
            WHERE COLUMNS(*) IS NOT NULL
        )
        SELECT d.region, d.date, count(DISTINCT customer_id) FILTER (v.date = d.date),
            count(DISTINCT customer_id)
        FROM (SELECT DISTINCT region, date FROM visits) d
        JOIN visits v ON v.region = d.region AND v.date BETWEEN d.date - 29 AND d.date
        GROUP BY 1, 2"""
    exact = index_by_key(collect_sql_rows(sql, any_shop), 2)
    estimated = index_by_key(
        collect_rows(queries.approx_active_customers(spark, any_shop)), 2
    )

    assert estimated.keys() == exact.keys()
    for region_date, counts in exact.items():
        assert min(estimated[region_date]) >= 1
        assert all(map(is_close, estimated[region_date], counts))


def test_customer_overlap(spark, any_shop):
    sql = """SELECT sub_category, list(DISTINCT customer_id) FROM shop_orders
        WHERE sub_category IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""
    buyers = {
        sub_category: set(customers)
        for sub_category, customers in collect_sql_rows(sql, any_shop)
    }
    estimated = index_by_key(
        collect_rows(queries.approx_customer_overlap(spark, any_shop)), 2
    )

    assert estimated.keys() == set(combinations(sorted(buyers), 2))
    for (a, b), (union_estimate, intersection_estimate) in estimated.items():
        union_size = len(buyers[a] | buyers[b])
        assert is_close(union_estimate, union_size)
        assert is_close(
            intersection_estimate, len(buyers[a] & buyers[b]), size=union_size
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_order_value_quantiles(spark, any_shop):
    sql = f"""SELECT category, month, list(revenue ORDER BY revenue) FROM {ENRICHED}
        WHERE revenue IS NOT NULL GROUP BY 1, 2"""
    exact = index_by_key(collect_sql_rows(sql, any_shop), 2)
    estimated = index_by_key(
        collect_rows(queries.approx_order_value_quantiles(spark, any_shop)), 2
    )

    assert estimated.keys() == exact.keys()
    for group, (values,) in exact.items():
        n, *quantiles = estimated[group]
        assert n == len(values)
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                estimate
                in values[max(floor((q - 0.002) * n) - 1, 0) : ceil((q + 0.002) * n)]
            )


def test_heavy_hitters(spark, any_shop):
    sql = """SELECT name, value, count(*)
        FROM shop_orders UNPIVOT (value FOR name IN (customer_id, product_id)) GROUP BY 1, 2"""
    exact = {
        key: n for key, (n,) in index_by_key(collect_sql_rows(sql, any_shop), 2).items()
    }
    total_rows = shop.orders(spark, any_shop).count()
    estimated = index_by_key(
        collect_rows(queries.approx_heavy_hitters(spark, any_shop)), 2
    )

    assert estimated.keys() >= {
        key for key, n in exact.items() if n >= 0.005 * total_rows
    }
    for key, (estimate,) in estimated.items():
        assert exact[key] >= 0.004 * total_rows
        assert abs(estimate - exact[key]) <= 0.001 * total_rows


def test_monthly_preview(spark, any_shop):
    sql = f"""SELECT month, count(*), coalesce(sum(revenue), 0),
        coalesce(sum(revenue::DOUBLE ** 2), 0) FROM {ENRICHED} GROUP BY 1"""
    exact = index_by_key(collect_sql_rows(sql, any_shop), 1)
    estimated = index_by_key(
        collect_rows(queries.sampled_monthly_preview(spark, any_shop)), 1
    )

    assert estimated.keys() == exact.keys()
    for month, (n, revenue, sum_of_squares) in exact.items():
        rows_estimate, revenue_estimate = estimated[month]
        assert abs(rows_estimate - n) <= 18 * sqrt(n)
        assert abs(revenue_estimate - revenue) <= 18 * sqrt(sum_of_squares)


def test_sample_is_a_nonempty_proper_subset_of_input(spark, awkward_shop):
    orders_df = shop.orders(spark, awkward_shop)
    sampled_rows = Counter(collect_rows(sample.sample_orders(orders_df)))
    assert Counter() < sampled_rows < Counter(collect_rows(orders_df))


def test_unsampled_months_have_zero_totals(spark):
    orders_df = make_orders_df(
        spark, [make_order(), make_order(date=date(2024, 2, 1)), make_order(date=None)]
    )
    preview_df = sample.estimate_monthly_totals(
        make_orders_df(spark, [make_order()]), orders_df
    )
    assert sorted(collect_row_strings(preview_df)) == [
        "2024-01,10,1000.00",
        "2024-02,0,0.00",
        "NULL,0,0.00",
    ]
