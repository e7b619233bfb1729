"""Aggregations for the seven standard results.

All rows are counted, including duplicates and returned orders. Grouping keys are compared exactly,
and a null key forms its own group. A ``sales`` argument accepts either the enriched orders or any
pre-aggregated totals that still contain the result's grouping keys.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures, ratios
from orderloom.functions.money import TOTAL_AMOUNT_TYPE
from orderloom.functions.periods import month_label, month_start
from orderloom.functions.returns import MIN_RATED_ORDERS
from orderloom.operators import totals
from orderloom.operators.enrich import enrich
from orderloom.reports.layout import RESULT_SPECS, Layout
from orderloom.schema import PRODUCT_KEYS
from orderloom.scratch import materialize


def _finalize_result(name: str, rows: DataFrame, *figures: Column) -> DataFrame:
    """Add the derived metrics in ``figures``, then select and sort by the named result's spec."""
    spec = RESULT_SPECS[name]
    return spec.in_order(rows.select("*", *figures).select(*spec.keys, *spec.figures))


def kpis(enriched: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Compute the six KPIs as a single row, even if there are no orders."""

    # Each distinct count scans only its own column. In a single aggregation with the sums, Spark
    # would expand every row into three and carry the sums through the shuffle of all IDs.
    def distinct_count(column: str) -> Column:
        return enriched.agg(F.count_distinct(column)).scalar()

    return totals.aggregate_by(enriched if sales is None else sales, []).select(
        distinct_count("order_id").alias("total_orders"),
        distinct_count("customer_id").alias("unique_customers"),
        *totals.kpi_columns(),
    )


def monthly(sales: DataFrame) -> DataFrame:
    """Aggregate sales for each month that has orders; the null month sorts first."""
    return _finalize_result(
        "monthly", totals.aggregate_by(sales, ["month"]), totals.return_rate()
    )


def by_category(sales: DataFrame) -> DataFrame:
    """Aggregate sales by category and sub-category, with each group's share of total revenue."""
    category_totals = totals.aggregate_by(sales, ["category", "sub_category"])
    # Aggregating the same metrics as the result lets the grand total reuse its scan and shuffle.
    agg_exprs = totals.rollup_aggregates(RESULT_SPECS["by_category"].figures)
    grand_total = category_totals.agg(F.struct(*agg_exprs)).scalar()
    share = ratios.percentage(F.col("revenue"), grand_total["revenue"])
    return _finalize_result(
        "by_category", category_totals, share.alias("revenue_share_pct")
    )


def by_region(sales: DataFrame) -> DataFrame:
    """Compute sales and return rate per region and city."""
    return _finalize_result(
        "by_region",
        totals.aggregate_by(sales, ["region", "city"]),
        totals.return_rate(),
    )


def by_segment(enriched: DataFrame) -> DataFrame:
    """Compute customer count and sales per segment; a customer in two segments counts in both."""
    segment_totals = enriched.groupBy("customer_segment").agg(
        F.count_distinct("customer_id").alias("customers"),
        measures.orders(),
        measures.revenue(),
    )
    per_customer = ratios.safe_divide(
        F.col("revenue"), F.col("customers"), TOTAL_AMOUNT_TYPE
    )
    return _finalize_result(
        "by_segment", segment_totals, per_customer.alias("revenue_per_customer")
    )


def returns(sales: DataFrame, min_orders: int = MIN_RATED_ORDERS) -> DataFrame:
    """Compute returns per product with at least ``min_orders`` orders, highest rate first."""
    eligible_df = totals.aggregate_by(sales, PRODUCT_KEYS).filter(
        F.col("orders") >= min_orders
    )
    return _finalize_result(
        "returns",
        eligible_df,
        F.col("orders").alias("total_orders"),
        totals.return_rate(),
    )


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by net revenue; gross revenue is after discounts."""
    product_totals = totals.aggregate_by(sales, PRODUCT_KEYS)
    return _finalize_result(
        "top_products", product_totals, F.col("revenue").alias("gross_revenue")
    ).limit(n)


def compute_shared_totals(enriched: DataFrame) -> DataFrame:
    """Pre-aggregate by product and by market (month, region, city) for six results to roll up.

    Both grouping sets share one scan and one shuffle. ``is_market`` distinguishes them, since any
    key may be null.
    """
    product_keys = [*PRODUCT_KEYS, "sub_category"]
    market_keys = ["month", "region", "city"]
    return (
        enriched.withColumn("month", month_start("date"))
        .groupingSets([product_keys, market_keys], *product_keys, *market_keys)
        .agg(*totals.order_aggregates(), (F.grouping("month") == 0).alias("is_market"))
        .withColumn("month", month_label("month"))
    )


def from_shared_totals(
    name: str, enriched: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Build the named result from materialized totals; only distinct counts rescan the orders."""
    product_totals = totals_df.filter("NOT is_market")
    market_totals = totals_df.filter("is_market")
    builders = {
        "kpis": lambda: kpis(enriched, market_totals),
        "monthly": lambda: monthly(market_totals),
        "by_category": lambda: by_category(product_totals),
        "by_region": lambda: by_region(market_totals),
        "by_segment": lambda: by_segment(enriched),
        "returns": lambda: returns(product_totals),
        "top_products": lambda: top_products(product_totals),
    }
    return builders[name]()


def run_all(
    orders: DataFrame,
    layout: Layout = "full",
    names: Iterable[str] = tuple(RESULT_SPECS),
) -> dict[str, DataFrame]:
    """Build all seven results, or those in ``names``. Shared totals are materialized eagerly."""
    enriched = enrich(orders)
    totals_df = materialize(compute_shared_totals(enriched))
    return {
        name: RESULT_SPECS[name].in_layout(
            from_shared_totals(name, enriched, totals_df), layout
        )
        for name in names
    }
