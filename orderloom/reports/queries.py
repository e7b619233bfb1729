"""Standard report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from orderloom.operators.enrich import enrich
from orderloom.reports import charts, display, markdown, results, views
from orderloom.scratch import materialize, output_path
from orderloom.sinks import csv_files
from orderloom.sources import shop


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order row with its revenue, net revenue, return flag and month.

    All reports are built on this view so that they share one definition of revenue.
    """
    return shop.enriched_orders(spark, data_dir)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall orders, customers, revenue, net revenue, average discount and return rate."""
    return results.kpis(shop.enriched_orders(spark, data_dir))


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and return rate per month."""
    return results.monthly(shop.enriched_orders(spark, data_dir))


def by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and revenue share per category and sub-category."""
    return results.by_category(shop.enriched_orders(spark, data_dir))


def by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and return rate per region and city.

    Cities with the same name in different regions are grouped separately.
    """
    return results.by_region(shop.enriched_orders(spark, data_dir))


def by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and sales per customer segment."""
    return results.by_segment(shop.enriched_orders(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return metrics for every product ordered more than once.

    Includes products with no returns. Sorted by return rate descending to guide quality checks.
    """
    return results.returns(shop.enriched_orders(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue."""
    return results.top_products(shop.enriched_orders(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for gross and net revenue per month."""
    return charts.monthly_series(monthly(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each category's share of revenue."""
    return charts.category_share(shop.enriched_orders(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for revenue per region."""
    return charts.region_totals(shop.enriched_orders(spark, data_dir))


def return_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the eight highest return rates and their severity bands."""
    return charts.return_watchlist(returns(spark, data_dir))


def return_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity band of every product in the return analysis, not just the top eight."""
    return charts.return_bands(returns(spark, data_dir))


def segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for revenue per customer segment."""
    return charts.segment_series(by_segment(spark, data_dir))


def month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the highest and lowest revenue."""
    return display.month_extremes(monthly(spark, data_dir))


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs formatted for display."""
    return display.kpi_table(kpis(spark, data_dir))


def monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend formatted for display."""
    return display.monthly_table(monthly(spark, data_dir))


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products formatted for display."""
    return display.product_table(top_products(spark, data_dir))


def returns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full return analysis formatted for display."""
    return display.returns_table(returns(spark, data_dir))


def results_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven results as CSV in the compact layout, and read every cell back.

    Downstream spreadsheets depend on these files; the returned cells show that row order and
    values survive the round trip.
    """
    compact_results = results.run_all(shop.orders(spark, data_dir), layout="compact")
    export_paths = csv_files.export_results(
        compact_results, output_path(spark, "result_exports")
    )
    return csv_files.read_cells(spark, export_paths)


def sql_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders table, compute the seven results in SQL, and return them in long format.

    This is the entry point for SQL analysts. An existing orders table is not overwritten.
    """
    orders = shop.orders(spark, data_dir)
    sql_results = views.run_script(
        orders, output_path(spark, "sql_orders"), prefix="script_"
    )
    return views.stack_results(sql_results)
