"""Tests for the physical plan properties that queries need to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.queries import kpi_cube
from orderloom.analytics.returns import return_maturity
from orderloom.quality.values import find_price_outliers
from orderloom.reports import queries
from orderloom.reports.charts import CHARTS
from orderloom.reports.layout import RESULT_SPECS
from orderloom.reports.results import compute_shared_totals
from orderloom.sources import shop
from tests.support import executed_plan, collect_row_strings

NUMERIC_COLUMNS = {"units", "unit_price", "discount"}


def get_scan_columns(plan):
    """Return the set of columns read by each Parquet scan in the executed plan."""
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize("name", [*RESULT_SPECS, *CHARTS])
def test_report_uses_partial_aggregation_and_no_python_udfs(spark, small_shop, name):
    plan = executed_plan(getattr(queries, name)(spark, small_shop))
    assert "partial_" in plan
    assert not re.search(
        "Python|Arrow|Window|Join|CartesianProduct|SortAggregate", plan
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.monthly,
            {"order_id", "date", "shipping_cost", "returned", *NUMERIC_COLUMNS},
        ),
        (
            queries.top_products,
            {"product_name", "category", "shipping_cost", *NUMERIC_COLUMNS},
        ),
        (
            queries.return_watchlist,
            {"order_id", "product_name", "category", "returned"},
        ),
        (queries.segment_series, {"customer_segment", *NUMERIC_COLUMNS}),
    ],
)
def test_query_uses_one_scan_with_column_pruning(spark, small_shop, query, columns):
    assert get_scan_columns(executed_plan(query(spark, small_shop))) == [columns]


def test_shared_totals_use_one_scan_and_one_shuffle(spark, small_shop):
    plan = executed_plan(
        compute_shared_totals(queries.orders_enriched(spark, small_shop))
    )
    (columns,) = get_scan_columns(plan)
    assert "customer_id" not in columns
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("query", [queries.by_category, queries.category_share])
def test_grand_total_reuses_group_by_exchange(spark, small_shop, query):
    assert "ReusedExchange" in executed_plan(query(spark, small_shop))


@pytest.mark.parametrize("query", [queries.top_products, queries.return_watchlist])
def test_top_n_queries_avoid_global_sort(spark, small_shop, query):
    plan = executed_plan(query(spark, small_shop))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_cube_avoids_python_udfs_and_per_level_id_shuffles(spark, small_shop):
    plan = executed_plan(kpi_cube(spark, small_shop))
    assert not re.search("Python|Arrow", plan)
    assert not re.search(r"hashpartitioning\([^)]*_id#[^)]*level#", plan)


def test_return_maturity_groups_orders_once_and_sizes_join_partitions_by_row_count(
    spark, configure
):
    configure({"spark.orderloom.rowsPerTask": "100"})
    num_partitions = 16 * spark.sparkContext.defaultParallelism
    ids_df = spark.range(50 * num_partitions)
    orders_df = ids_df.selectExpr("string(id) AS order_id", "DATE '2024-01-15' AS date")
    returns_log_df = ids_df.selectExpr(
        "string(id DIV 2) AS order_id",
        "timestampadd(DAY, id % 2 * 31, TIMESTAMP_NTZ '2024-01-14') AS logged_at",
    )
    maturity_df = return_maturity(orders_df, returns_log_df)
    plan = executed_plan(maturity_df)
    assert plan.count(f", {num_partitions}), REPARTITION_BY_NUM") == 2
    assert not re.search(r"keys=\[order_key#\d+, ordered_on", plan)
    assert collect_row_strings(maturity_df) == [
        f"2024-01,{50 * num_partitions},0.00,0.00,50.00"
    ]


def test_filter_on_enriched_view_is_pushed_down(spark, small_shop):
    plan = executed_plan(
        queries.orders_enriched(spark, small_shop).filter("region = 'Delta'")
    )
    assert "EqualTo(region,Delta)" in plan
    assert "Exchange" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_join_to_intermediate_table_uses_aqe_skew_join(
    spark, configure, medium_shop, tmp_path
):
    skewed_key = F.when(F.rand(0) < 1 / 3, "best seller").otherwise(F.col("product_id"))
    orders_df = shop.orders(spark, medium_shop).withColumn("product_id", skewed_key)
    orders_df.repartition(8).write.parquet(str(tmp_path / "orders"))
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.read.parquet(str(tmp_path / "orders"))
    assert "skew=true" in executed_plan(find_price_outliers(skewed_df))
