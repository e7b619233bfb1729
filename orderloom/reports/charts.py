"""Datasets for the five charts, each derived from a standard report result.

The category and region charts only sum revenue, so they also accept enriched orders as input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.functions import money, ratios
from orderloom.functions.returns import HIGH_RATE, MEDIUM_RATE, severity_band
from orderloom.reports.layout import RESULT_SPECS
from orderloom.schema import PRODUCT_KEYS


def _aggregate_revenue_by(dimension: str, sales: DataFrame) -> DataFrame:
    """Sum revenue by ``dimension``, excluding null labels and replacing null totals with 0."""
    labelled_sales = sales.filter(F.col(dimension).isNotNull())
    return labelled_sales.groupBy(dimension).agg(
        money.zero_if_null(F.sum("revenue")).alias("revenue")
    )


def monthly_series(monthly: DataFrame) -> DataFrame:
    """Return gross and net revenue per month, in thousands."""
    months = RESULT_SPECS["monthly"].in_order(monthly)
    return months.select(
        "month",
        money.in_thousands("revenue").alias("revenue_k"),
        money.in_thousands("net_revenue").alias("net_revenue_k"),
    )


def category_share(sales: DataFrame) -> DataFrame:
    """Return each non-null category's revenue and share of their total, by ascending revenue."""
    categories = _aggregate_revenue_by("category", sales)
    total = categories.agg(F.sum("revenue")).scalar()
    share = ratios.percentage(F.col("revenue"), total, DecimalType(18, 1))
    return categories.withColumn("share_pct", share).orderBy("revenue", "category")


def region_totals(sales: DataFrame) -> DataFrame:
    """Return revenue per non-null region, in rupees and in thousands, sorted ascending."""
    regions = _aggregate_revenue_by("region", sales).orderBy("revenue", "region")
    return regions.withColumn("revenue_k", money.in_thousands("revenue"))


def return_bands(
    returns: DataFrame, high: float = HIGH_RATE, medium: float = MEDIUM_RATE
) -> DataFrame:
    """Assign a severity band to each product in ``returns``, sorted by descending return rate."""
    rate = F.col("return_rate_pct")
    banded = returns.select(
        *PRODUCT_KEYS, rate, severity_band(rate, high, medium).alias("band")
    )
    return RESULT_SPECS["returns"].in_order(banded)


def return_watchlist(
    returns: DataFrame, n: int = 8, high: float = HIGH_RATE, medium: float = MEDIUM_RATE
) -> DataFrame:
    """Return the top ``n`` products by return rate, with their severity bands."""
    return return_bands(returns, high, medium).limit(n)


def segment_series(by_segment: DataFrame) -> DataFrame:
    """Return revenue per customer segment in thousands, sorted descending."""
    segments = RESULT_SPECS["by_segment"].in_order(by_segment)
    return segments.select(
        "customer_segment", money.in_thousands("revenue").alias("revenue_k")
    )


# Maps each chart name to its source result name and transform function.
CHARTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "monthly_series": ("monthly", monthly_series),
    "category_share": ("by_category", category_share),
    "region_totals": ("by_region", region_totals),
    "return_watchlist": ("returns", return_watchlist),
    "segment_series": ("by_segment", segment_series),
}
