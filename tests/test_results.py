"""Test the standard reports against hand-calculated expected values."""

from decimal import Decimal

import pytest

from orderloom.operators.enrich import enrich
from orderloom.reports import charts, display, duckdb_sql, queries, results, views
from orderloom.reports.layout import RESULT_SPECS
from orderloom.sources import shop
from orderloom.sources.conform import read_orders_csv
from tests.support import (
    CSV_HEADER,
    make_df,
    make_order,
    make_orders_df,
    collect_rows,
    collect_sql_rows,
    collect_row_strings,
)

# Synthetic orders covering half-cent rounding, a duplicate ID, a misspelt flag, tied months and nulls.
EDGE_CASE_CSV = """
E01,2023-12-31,C1,Retail,P1,Lamp,Home,Light,N,Aston,1,10.05,0.50,0.004,Yes
E02,2024-01-01,C1,Trade,P2,Lamp,Home,Light,N,Aston,2,50,0,10,yes
E02,2024-01-15,C2,Retail,P1,Lamp,Home,Light,S,Aston,1,20,1.00,5,No
,2024-02-29,C2,Retail,P3,Kite,Toys,Outdoor,S,Brill,1,60,0,0,Yes
E05,2024-02-01,C3,Retail,P3,Kite,Toys,Outdoor,S,Brill,1,40,0,,
E06,2024-03-01,,Guest,P4,Mug,,Table,NA,Cray,3,8,,2,Yes
E07,,,Guest,P4,Mug,,Table,NA,Cray,1,8.50,0,2,No
"""
EDGE_CASE_RESULTS = {
    "kpis": ["5,3,213.53,156.52,25.00,42.86"],
    "monthly": [
        "NULL,1,8.50,6.50,0.00",
        "2023-12,1,5.03,5.02,100.00",
        "2024-01,2,100.00,85.00,0.00",
        "2024-02,1,100.00,60.00,50.00",
        "2024-03,1,NULL,NULL,100.00",
    ],
    "by_category": [
        "Home,Light,3,4,105.03,49.19",
        "Toys,Outdoor,1,2,100.00,46.83",
        "NULL,Table,2,4,8.50,3.98",
    ],
    "by_region": [
        "N,Aston,2,105.03,95.02,50.00",
        "S,Brill,1,100.00,60.00,50.00",
        "NULL,Cray,2,8.50,6.50,50.00",
        "S,Aston,1,0.00,-5.00,0.00",
    ],
    "by_segment": [
        "Retail,3,3,105.03,35.01",
        "Trade,1,1,100.00,100.00",
        "Guest,0,2,8.50,NULL",
    ],
    "returns": ["Mug,NULL,2,1,50.00,0.00", "Lamp,Home,3,1,33.33,5.03"],
    "top_products": [
        "Lamp,Home,4,105.03,90.02",
        "Kite,Toys,2,100.00,60.00",
        "Mug,NULL,4,8.50,6.50",
    ],
}


@pytest.fixture(scope="module")
def edge_orders(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "orders.csv"
    path.write_text(CSV_HEADER + EDGE_CASE_CSV)
    return read_orders_csv(spark, str(path))


def test_net_revenue_uses_unrounded_revenue(edge_orders):
    enriched_df = enrich(edge_orders).select(
        "revenue", "net_revenue", "is_returned", "month"
    )
    assert collect_row_strings(enriched_df) == [
        "5.03,5.02,1,2023-12",
        "100.00,90.00,0,2024-01",
        "0.00,-5.00,0,2024-01",
        "60.00,60.00,1,2024-02",
        "40.00,NULL,0,2024-02",
        "NULL,NULL,1,2024-03",
        "8.50,6.50,0,NULL",
    ]


@pytest.mark.parametrize("way", ["one by one", "from shared totals", "in SQL"])
def test_standard_reports_match_expected_rows_and_schemas(
    spark, edge_orders, tmp_path, way
):
    if way == "one by one":
        result_dfs = {
            name: getattr(results, name)(enrich(edge_orders)) for name in RESULT_SPECS
        }
    elif way == "from shared totals":
        result_dfs = results.run_all(edge_orders)
    else:
        result_dfs = views.run_script(
            edge_orders, str(tmp_path / "orders"), prefix="edge_"
        )

    assert {
        name: collect_row_strings(df) for name, df in result_dfs.items()
    } == EDGE_CASE_RESULTS
    for name, df in result_dfs.items():
        assert df.dtypes == make_df(spark, [], RESULT_SPECS[name].schema).dtypes


@pytest.mark.parametrize(
    ("derive", "source", "expected"),
    [
        (
            charts.category_share,
            results.by_category,
            ["Toys,100.00,48.8", "Home,105.03,51.2"],
        ),
        (
            charts.region_totals,
            results.by_region,
            ["S,100.00,0.10000", "N,105.03,0.10503"],
        ),
        (
            charts.return_watchlist,
            results.returns,
            ["Mug,NULL,50.00,high", "Lamp,Home,33.33,high"],
        ),
        (
            charts.segment_series,
            results.by_segment,
            ["Retail,0.10503", "Trade,0.10000", "Guest,0.00850"],
        ),
        (display.month_extremes, results.monthly, ["2024-01,2023-12,2024-01,2023-12"]),
        (
            display.returns_table,
            results.returns,
            ["Mug,NULL,2,1,50.0%", "Lamp,Home,3,1,33.33%"],
        ),
        (
            display.product_table,
            results.top_products,
            ["Lamp,Home,4,₹105,₹90", "Kite,Toys,2,₹100,₹60", "Mug,NULL,4,₹8,₹6"],
        ),
        (
            display.kpi_table,
            results.kpis,
            [
                "1,Total Orders,5",
                "2,Unique Customers,3",
                "3,Total Revenue,₹214",
                "4,Net Revenue,₹157",
                "5,Avg Discount,25.0%",
                "6,Return Rate,42.86%",
            ],
        ),
    ],
)
def test_chart_data_and_display_tables(edge_orders, derive, source, expected):
    assert collect_row_strings(derive(source(enrich(edge_orders)))) == expected


def test_compact_layout(edge_orders):
    compact_dfs = results.run_all(edge_orders, layout="compact")
    assert {name: ",".join(df.columns) for name, df in compact_dfs.items()} == {
        "kpis": "total_orders,unique_customers,total_revenue,total_net_revenue,"
        "avg_discount_pct,return_rate_pct",
        "monthly": "month,orders,revenue,net_revenue,return_rate_pct",
        "by_category": "category,sub_category,orders,units_sold,revenue",
        "by_region": "region,city,orders,revenue,return_rate_pct",
        "by_segment": "customer_segment,customers,orders,revenue,rev_per_customer",
        "returns": "product_name,category,total_orders,total_returns,return_rate_pct",
        "top_products": "product_name,category,units_sold,gross_revenue,net_revenue",
    }
    with pytest.raises(ValueError, match="Unknown layout"):
        RESULT_SPECS["kpis"].in_layout(compact_dfs["kpis"], "wide")


def test_return_rate_at_threshold_falls_in_lower_band(spark):
    rates = ["10.00", "10.01", "20.00", "20.01"]
    rows = [{"product_name": rate, "return_rate_pct": Decimal(rate)} for rate in rates]
    returns_df = make_df(spark, rows, RESULT_SPECS["returns"].schema)
    bands_df = charts.return_bands(returns_df).select("band")
    assert collect_row_strings(bands_df) == ["high", "medium", "medium", "low"]
    watchlist_df = charts.return_watchlist(returns_df, n=3, high=10, medium=5)
    assert collect_row_strings(watchlist_df.select("band")) == ["high"] * 3


def test_top_products_limited_to_ten_rows_with_ties(spark):
    tied_orders_df = make_orders_df(
        spark, [make_order(product_name=name) for name in "KJIHGFEDCBA"]
    )
    assert collect_row_strings(
        results.top_products(enrich(tied_orders_df)).select("product_name")
    ) == list("ABCDEFGHIJ")


def test_returns_filters_by_min_orders(edge_orders):
    returns_df = results.returns(enrich(edge_orders), min_orders=3)
    assert collect_row_strings(returns_df) == EDGE_CASE_RESULTS["returns"][1:]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        *RESULT_SPECS,
        *charts.CHARTS,
        "return_bands",
        "monthly_table",
        "product_table",
        "returns_table",
    ],
)
def test_row_order_matches_duckdb_with_ties_nulls_and_unicode(
    spark, awkward_shop, name
):
    expected = collect_sql_rows(getattr(duckdb_sql, name.upper()), awkward_shop)
    assert collect_rows(getattr(queries, name)(spark, awkward_shop)) == expected


def test_breakdowns_sum_to_total_revenue(spark, small_shop):
    result_dfs = results.run_all(shop.orders(spark, small_shop).repartition(7))
    total_revenue = result_dfs["kpis"].first().total_revenue
    for name in ("monthly", "by_category", "by_region", "by_segment"):
        assert result_dfs[name].groupBy().sum("revenue").first()[0] == total_revenue


def test_script_preserves_existing_table_and_supports_ad_hoc_sql(
    spark, edge_orders, tmp_path
):
    table_path = str(tmp_path / "orders")
    views.run_script(edge_orders, table_path, prefix="kept_")
    rerun_dfs = views.run_script(
        make_orders_df(spark, [make_order()]), table_path, prefix="kept_"
    )

    assert collect_row_strings(rerun_dfs["kpis"]) == EDGE_CASE_RESULTS["kpis"]
    assert spark.table("kept_orders").count() == 7
    losses_df = spark.sql(
        "SELECT order_id FROM kept_orders_enriched WHERE net_revenue < 0"
    )
    assert collect_row_strings(losses_df) == ["E02"]
