"""The enriched view of the orders, which every report reads."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderloom.functions import money, periods, returns


def enrich(orders: DataFrame) -> DataFrame:
    """Add ``revenue``, ``net_revenue``, ``is_returned`` and ``month`` to batch or streaming orders.

    Nothing is validated or dropped. Columns beyond the fifteen standard ones pass through.
    """
    return orders.withColumns(
        {
            "revenue": money.revenue(),
            "net_revenue": money.net_revenue(),
            "is_returned": returns.is_returned(),
            "month": periods.month_label("date"),
        }
    )


def enriched_schema(orders_schema: StructType) -> StructType:
    """Return the output schema of :func:`enrich` for the given input schema."""
    return (
        StructType(list(orders_schema))
        .add("revenue", money.ROW_AMOUNT_TYPE)
        .add("net_revenue", money.ROW_AMOUNT_TYPE)
        .add("is_returned", "integer")
        .add("month", "string")
    )
