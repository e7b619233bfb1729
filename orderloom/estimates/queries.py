"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.estimates import distinct, distribution, sample
from orderloom.scratch import output_path
from orderloom.sinks.tables import replace_table
from orderloom.sources import shop


def approx_kpi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers, overall and by month, region and segment.

    Exact counts shuffle every ID. These estimates take one scan and are typically within 1%.
    """
    return distinct.estimate_kpi_counts(shop.enriched_orders(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer sketches per region and day, and estimate active customers from them.

    Sketches are mergeable, so any trailing window can be computed without rescanning the orders.
    """
    sketches = distinct.daily_customer_sketches(shop.orders(spark, data_dir))
    return distinct.estimate_active_customers(
        replace_table(sketches, output_path(spark, "sketches"))
    )


def approx_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of sub-categories.

    Useful for sizing cross-sell audiences.
    """
    return distinct.estimate_customer_overlap(shop.orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category and month.

    Unlike the mean, the median is robust to a few bulk orders.
    """
    return distribution.order_value_quantiles(shop.enriched_orders(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for a disproportionate share of rows.

    These hot keys distort averages and can cause data skew in new jobs.
    """
    return distribution.heavy_hitters(shop.orders(spark, data_dir))


def sampled_monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of the orders and extrapolate the monthly trend from it.

    The stored sample can be reused for other ad hoc queries at a tenth of the cost.
    """
    orders = shop.orders(spark, data_dir)
    sampled_orders = replace_table(
        sample.sample_orders(orders), output_path(spark, "order_sample")
    )
    return sample.estimate_monthly_totals(sampled_orders, orders)
