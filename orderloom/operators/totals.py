"""The sums and counts that reports are derived from.

These metrics are additive, so coarse totals can be rolled up from finer-grained ones instead of
recomputed from the orders. That lets one scan of the orders serve many reports.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures, ratios
from orderloom.functions.periods import month_label, month_start

METRIC_TYPES = {
    "n_rows": "bigint",
    "orders": "bigint",
    "units_sold": "bigint",
    "revenue": "decimal(28,2)",
    "net_revenue": "decimal(28,2)",
    "total_returns": "bigint",
    "returned_revenue": "decimal(28,2)",
    "discount_sum": "decimal(28,6)",
    "discount_rows": "bigint",
}


def order_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the metrics from enriched orders."""
    return [
        measures.rows(),
        measures.orders(),
        measures.units_sold(),
        measures.revenue(),
        measures.net_revenue(),
        measures.total_returns(),
        measures.returned_revenue(),
        F.sum(measures.summable_discount()).alias("discount_sum"),
        F.count("discount").alias("discount_rows"),
    ]


def rollup_aggregates(columns: Collection[str] = tuple(METRIC_TYPES)) -> list[Column]:
    """Return the expressions that roll up the metrics in ``columns`` from finer-grained totals."""
    metric_types = {
        name: dtype for name, dtype in METRIC_TYPES.items() if name in columns
    }
    return [
        F.try_sum(name).cast(dtype).alias(name) for name, dtype in metric_types.items()
    ]


def aggregate_by(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the metrics by ``keys``, from enriched orders or from finer-grained totals.

    Spark prunes the metrics and input columns that the caller does not use.
    """
    is_aggregated = {"n_rows", "total_returns"} <= set(sales.columns)
    if is_aggregated:
        return sales.groupBy(*keys).agg(*rollup_aggregates(sales.columns))
    if "month" not in keys:
        return sales.groupBy(*keys).agg(*order_aggregates())
    # Formatting the month once per group instead of once per order cuts runtime by a quarter.
    grouped = (
        sales.withColumn("month", month_start("date"))
        .groupBy(*keys)
        .agg(*order_aggregates())
    )
    return grouped.withColumn("month", month_label("month"))


def return_rate() -> Column:
    """Compute returned rows as a percentage of all rows from aggregated totals."""
    return ratios.rate(F.col("total_returns"), F.col("n_rows")).alias("return_rate_pct")


def kpi_columns() -> list[Column]:
    """Derive revenue, net revenue, unweighted mean discount and return rate from the totals."""
    return [
        F.col("revenue").alias("total_revenue"),
        F.col("net_revenue").alias("total_net_revenue"),
        ratios.percentage(F.col("discount_sum"), F.col("discount_rows")).alias(
            "avg_discount_pct"
        ),
        return_rate(),
    ]
