"""Format report tables for display. Rows are sorted by their raw values before formatting."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import labels
from orderloom.reports.layout import RESULT_SPECS

Formatter = Callable[[str], Column]

# (caption, column, formatter) for each KPI, in display order.
_KPI_FORMATS: tuple[tuple[str, str, Formatter], ...] = (
    ("Total Orders", "total_orders", labels.grouped),
    ("Unique Customers", "unique_customers", labels.grouped),
    ("Total Revenue", "total_revenue", labels.rupees),
    ("Net Revenue", "total_net_revenue", labels.rupees),
    ("Avg Discount", "avg_discount_pct", labels.percent),
    ("Return Rate", "return_rate_pct", labels.percent),
)

# Columns and their formatters for each result displayed as a table.
_CELL_FORMATTERS: dict[str, dict[str, Formatter]] = {
    "monthly": {
        "month": F.col,
        "orders": labels.plain,
        "revenue": labels.rupees,
        "net_revenue": labels.rupees,
        "return_rate_pct": labels.percent,
    },
    "top_products": {
        "product_name": F.col,
        "category": F.col,
        "units_sold": labels.grouped,
        "gross_revenue": labels.rupees,
        "net_revenue": labels.rupees,
    },
    "returns": {
        "product_name": F.col,
        "category": F.col,
        "total_orders": labels.plain,
        "total_returns": labels.plain,
        "return_rate_pct": labels.percent,
    },
}


def cells(result_name: str) -> list[Column]:
    """Return the column expressions that format the named result for display."""
    return [
        formatter(column).alias(column)
        for column, formatter in _CELL_FORMATTERS[result_name].items()
    ]


def kpi_table(kpis: DataFrame) -> DataFrame:
    """Unpivot the six KPIs into rows of position, metric caption and formatted value."""
    kpi_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(caption).alias("metric"),
            formatter(column).alias("value"),
        )
        for position, (caption, column, formatter) in enumerate(_KPI_FORMATS, start=1)
    ]
    return kpis.select(F.inline(F.array(*kpi_structs)))


def monthly_table(monthly: DataFrame) -> DataFrame:
    """Format the monthly trend with currency and percentage strings."""
    return RESULT_SPECS["monthly"].in_order(monthly).select(*cells("monthly"))


def product_table(top_products: DataFrame) -> DataFrame:
    """Format the top products with digit separators for units and currency strings for revenue."""
    return (
        RESULT_SPECS["top_products"]
        .in_order(top_products)
        .select(*cells("top_products"))
    )


def returns_table(returns: DataFrame) -> DataFrame:
    """Format the return analysis with plain counts and percentage strings."""
    return RESULT_SPECS["returns"].in_order(returns).select(*cells("returns"))


def month_extremes(monthly: DataFrame) -> DataFrame:
    """Return exactly one row with the best and worst months by revenue; ties go to the earliest.

    Undated orders count as a null month, so both are also reported for non-null months only.
    """
    month, revenue = F.col("month"), F.col("revenue")

    def get_first_month_by(sort_key: Column, is_eligible: Column) -> Column:
        return F.min_by(
            month, F.when(is_eligible & revenue.isNotNull(), F.struct(sort_key, month))
        )

    return monthly.agg(
        get_first_month_by(-revenue, F.lit(True)).alias("best_month"),
        get_first_month_by(revenue, F.lit(True)).alias("worst_month"),
        get_first_month_by(-revenue, month.isNotNull()).alias("best_dated_month"),
        get_first_month_by(revenue, month.isNotNull()).alias("worst_dated_month"),
    )
