"""Exact analytical queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import (
    alerts,
    baskets,
    cube,
    customers,
    products,
    refunds,
    returns,
    sales,
)
from orderloom.analytics.period_report import (
    get_latest_quarter_months,
    build_period_report,
)
from orderloom.changes.feed import merged_orders
from orderloom.scratch import output_path
from orderloom.sinks.month_store import MonthStore
from orderloom.sources import shop


def enriched_month_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched orders partitioned by month and build the latest quarter's report.

    The report reads only three monthly partitions, regardless of how much history is stored.
    """
    store = MonthStore(spark, output_path(spark, "orders_by_month"))
    store.replace_all(shop.orders(spark, data_dir))
    return build_period_report(store, get_latest_quarter_months(store))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of month, region, category and segment filters.

    Distinct counts are not additive, so dashboards need each combination precomputed.
    """
    return cube.kpi_cube(shop.enriched_orders(spark, data_dir))


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue from category to product, with shares and ranks.

    Identifies the products that drive a category's performance.
    """
    return sales.category_drilldown(shop.enriched_orders(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, growth and year-to-date revenue per category.

    Months without sales are zero-filled so that growth is measured against the correct month.
    """
    return sales.monthly_growth(shop.enriched_orders(spark, data_dir))


def daily_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per city with rolling 7-day and 28-day metrics.

    Lets regional teams track revenue during the month without day-of-week effects.
    """
    return sales.daily_city_trend(shop.enriched_orders(spark, data_dir))


def regional_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a region's order volume was over twice or under half its baseline."""
    return alerts.volume_alerts(shop.orders(spark, data_dir))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduct discounts, shipping and returns from list value, per month and region.

    Unlike the standard reports, this shows the revenue retained after all deductions.
    """
    return sales.revenue_waterfall(shop.enriched_orders(spark, data_dir))


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order size, revenue and returns per category and discount bucket.

    Shows whether higher discounts lead to larger orders or just more returns.
    """
    return sales.discount_performance(shop.enriched_orders(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's yearly revenue change to volume, price, new and lost products.

    The four effects sum to the total change and separate volume growth from price increases.
    """
    return sales.revenue_bridge(shop.enriched_orders(spark, data_dir))


def regional_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per region and month, with their previous month's rank.

    The previous rank is included even if it was outside the top ten, to highlight rising products.
    """
    return products.regional_top_products(shop.enriched_orders(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    Class A covers the top 80% of revenue and must stay in stock; class C covers the bottom 5%.
    """
    return products.revenue_concentration(shop.enriched_orders(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price periods from its orders.

    The shop stores no price history, so this derives the prices charged and their effective dates.
    """
    return products.price_history(shop.orders(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids that refer to the same product across renames and relistings.

    Keeps a product's history continuous when its name or id changes.
    """
    return products.identity_groups(shop.orders(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lifetime summary for each customer.

    Serves as the customer lookup table for customer service and marketing.
    """
    return customers.customer_value(shop.enriched_orders(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are relative to all customers and are used for campaign targeting.
    """
    return customers.rfm_scores(shop.enriched_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly acquisition cohort.

    Comparing cohorts at the same age shows whether newer customers are more or less loyal.
    """
    return customers.cohort_retention(shop.enriched_orders(spark, data_dir))


def customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month.

    A stable customer count can hide high churn offset by new customers.
    """
    return customers.customer_flows(shop.orders(spark, data_dir))


def segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments per month.

    The segment report counts these customers in both segments, so its counts exceed the total.
    """
    return customers.segment_moves(shop.orders(spark, data_dir))


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return reasons and time to return per category.

    Requires both tables: the reason comes from the returns log and the category from the orders.
    """
    return returns.return_reasons(
        shop.orders(spark, data_dir), shop.returns_log(spark, data_dir)
    )


def return_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's orders returned within 7, 14 and 30 days.

    The raw return rate is understated for recent months because their returns are incomplete.
    """
    return returns.return_maturity(
        shop.orders(spark, data_dir), shop.returns_log(spark, data_dir)
    )


def refund_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book a refund for each returns log entry against the orders with all changes applied.

    Refunds are capped at the order's revenue. Rejected entries are written to a separate table.
    """
    orders = merged_orders(shop.orders(spark, data_dir), shop.changes(spark, data_dir))
    out_dir = output_path(spark, "refunds")
    entries = shop.returns_log(spark, data_dir)
    ledger, _ = refunds.book_refunds(
        orders, entries, f"{out_dir}/ledger", f"{out_dir}/unbooked"
    )
    return ledger


def return_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose monthly return rate moved into a different severity band.

    A lifetime rate can hide a defective batch; this shows the month an issue starts or ends.
    """
    return returns.return_band_changes(shop.enriched_orders(spark, data_dir))


def reorder_after_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reorder rate and time to reorder for purchases with and without a return.

    Measures the impact of returns on retention, beyond the cost of the goods.
    """
    return returns.reorder_after_return(shop.enriched_orders(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are repeatedly ordered together, with their lift.

    Pairs with a high lift are candidates for bundles.
    """
    return baskets.products_bought_together(shop.orders(spark, data_dir))


def product_basket_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph.

    Central products drive sales of other products, so their own revenue understates their value.
    """
    return baskets.basket_centrality(shop.orders(spark, data_dir))


def frequent_sub_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of sub-categories in customers' lifetime purchases.

    Shows which parts of the catalog appeal to the same customers.
    """
    return baskets.frequent_sub_category_sets(shop.orders(spark, data_dir))
