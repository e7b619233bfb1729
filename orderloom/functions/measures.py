"""Aggregate expressions over enriched orders, aliased to their standard report column names.

Sums ignore nulls and return null for groups with no non-null values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ratios


def rows() -> Column:
    """Count all rows, including those with a null order ID."""
    return F.count("*").alias("n_rows")


def orders() -> Column:
    """Count rows with a non-null order ID, including duplicates."""
    return F.count("order_id").alias("orders")


def units_sold() -> Column:
    """Sum units, including negative values; return null on overflow."""
    return F.try_sum("units").alias("units_sold")


def revenue() -> Column:
    """Sum revenue after discounts, including returned orders."""
    return F.sum("revenue").alias("revenue")


def net_revenue() -> Column:
    """Sum revenue after discounts and shipping, including returned orders."""
    return F.sum("net_revenue").alias("net_revenue")


def total_returns() -> Column:
    """Count rows flagged as returned."""
    return F.sum("is_returned").alias("total_returns")


def returned_revenue() -> Column:
    """Sum the revenue of rows flagged as returned; all other rows contribute 0."""
    returned_amount = F.when(F.col("is_returned") == 1, F.col("revenue")).otherwise(0)
    return F.sum(returned_amount).alias("returned_revenue")


def return_rate() -> Column:
    """Compute the percentage of rows flagged as returned, not weighted by units or value."""
    return ratios.rate(F.sum("is_returned"), F.count("*")).alias("return_rate_pct")


def summable_discount() -> Column:
    """Widen the discount type so that summing trillions of rows does not overflow."""
    return F.col("discount").cast("decimal(18,6)")
