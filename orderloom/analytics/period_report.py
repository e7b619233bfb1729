"""Period reports that read only the required partitions of the month store."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from orderloom.functions import measures
from orderloom.sinks.month_store import MonthStore


def get_latest_quarter_months(store: MonthStore) -> list[str]:
    """Return the months of the latest order's calendar quarter, or ``[]`` if no order has a date."""
    for label in reversed(store.dated_months()):
        if not store.read([label]).isEmpty():
            year, _, month = label.rpartition("-")
            first_month = (int(month) - 1) // 3 * 3 + 1
            return [
                f"{year}-{month_num:02d}"
                for month_num in range(first_month, first_month + 3)
            ]
    return []


def build_period_report(store: MonthStore, months: Collection[str]) -> DataFrame:
    """Aggregate orders and revenue by month and region for the given months."""
    return (
        store.read(months)
        .groupBy("month", "region")
        .agg(measures.orders(), measures.revenue(), measures.net_revenue())
    )
