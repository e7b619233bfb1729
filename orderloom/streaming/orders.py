"""Streaming jobs that maintain order tables from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.changes.feed import get_latest_changes, is_delete
from orderloom.operators.enrich import enrich, enriched_schema
from orderloom.schema import CHANGE_SCHEMA, ORDER_COLUMNS
from orderloom.sinks.batches import DELETED, KeyedTable
from orderloom.sinks.tables import read_table_or_empty
from orderloom.streaming.feeds import new_orders
from orderloom.streaming.job import StreamJob, to_keyed_table, to_table


class EnrichedOrders(StreamJob):
    """Appends each new order exactly once, enriched with its revenue, return flag and month."""

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "orders": to_table(enrich(new_orders(changes)), f"{self.folder}/orders")
        }

    def read(self) -> DataFrame:
        schema = enriched_schema(CHANGE_SCHEMA)
        return read_table_or_empty(self.spark, f"{self.folder}/orders", schema)


class CurrentOrders(StreamJob):
    """Maintains the latest row for each non-deleted order. Changes may arrive out of order.

    Deletes remain in the streaming state as tombstones, so an older change cannot restore an order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = KeyedTable(
            spark, f"{folder}/orders", CHANGE_SCHEMA, ["order_id"]
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        latest_changes = get_latest_changes(changes).withColumn(DELETED, is_delete())
        return {"orders": to_keyed_table(latest_changes, self._orders)}

    def read(self) -> DataFrame:
        return self._orders.read().select(*ORDER_COLUMNS, "change_id", "changed_at")
