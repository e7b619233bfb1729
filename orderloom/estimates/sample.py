"""A quick preview of the monthly trend from a random sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures, money
from orderloom.operators.enrich import enrich
from orderloom.operators.joins import join_null_safe

DOWNSAMPLE_FACTOR = 10


def sample_orders(
    orders: DataFrame, factor: int = DOWNSAMPLE_FACTOR, seed: int = 0
) -> DataFrame:
    """Sample each row, including duplicates, independently with probability ``1 / factor``."""
    return orders.sample(fraction=1 / factor, seed=seed)


def estimate_monthly_totals(
    sample: DataFrame, orders: DataFrame, factor: int = DOWNSAMPLE_FACTOR
) -> DataFrame:
    """Extrapolate monthly row counts and revenue from ``sample``.

    Only the dates are read from ``orders``, so that months missing from the sample still appear.
    """
    months = enrich(orders).select("month").distinct()
    sample_totals = (
        enrich(sample).groupBy("month").agg(measures.rows(), measures.revenue())
    )
    return join_null_safe(months, sample_totals, ["month"], "left").select(
        "month",
        F.zeroifnull(F.col("n_rows") * factor).alias("rows_estimate"),
        money.zero_if_null(F.col("revenue") * factor).alias("revenue_estimate"),
    )
