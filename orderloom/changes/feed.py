"""Change data capture (CDC) semantics for the order feed.

Each change contains the full order row. The latest change by event time wins, regardless of
arrival order: a delete removes the order, and any other type upserts it as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.schema import ORDER_COLUMNS
from orderloom.scratch import materialize


def is_delete() -> Column:
    """Check whether the change type is ``delete``, using an exact, case-sensitive match."""
    return F.col("change_type") == "delete"


def change_sort_key() -> Column:
    """Return a key that sorts changes by event time, breaking ties by change id."""
    return F.struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order from a batch or streaming DataFrame.

    Partial aggregation reduces the rows before the shuffle.
    """
    value_columns = [column for column in changes.columns if column != "order_id"]
    latest_row = F.max_by(F.struct(*value_columns), change_sort_key()).alias("last")
    latest_changes = changes.groupBy("order_id").agg(latest_row)
    return latest_changes.select("order_id", "last.*").select(*changes.columns)


def merged_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders with all ``changes`` applied, without updating the stored orders."""
    latest_changes = materialize(get_latest_changes(changes))
    unchanged = orders.join(latest_changes, "order_id", "left_anti").select(
        *ORDER_COLUMNS
    )
    return unchanged.union(latest_changes.filter(~is_delete()).select(*ORDER_COLUMNS))
