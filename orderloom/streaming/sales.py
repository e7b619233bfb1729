"""Streaming hourly and daily sales aggregations over new orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions import measures, money
from orderloom.functions.periods import hour_start
from orderloom.operators.ordering import top_per_group
from orderloom.schema import CHANGE_SCHEMA, PRODUCT_KEYS
from orderloom.sinks.batches import KeyedTable
from orderloom.sinks.tables import read_table_or_empty
from orderloom.streaming.feeds import new_orders
from orderloom.streaming.job import StreamJob, to_keyed_table, to_table

_SALES_SCHEMA = (
    "product_name string, category string, units_sold bigint, net_revenue decimal(28,2)"
)


class HourlyRevenue(StreamJob):
    """Aggregates order count and revenue by hour and region, routing late orders to their own table.

    Lateness is determined by comparing ``received_at`` with ``changed_at``. A watermark would make
    it depend on micro-batch boundaries, and would silently drop late orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay
        schema = "hour_start timestamp_ntz, region string, orders bigint, revenue decimal(28,2)"
        self._hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["hour_start", "region"]
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = F.col("received_at") > F.col("changed_at") + self._max_delay
        hourly_df = (
            new_orders(
                changes.filter(~is_late), "changed_at", "region", *money.REVENUE_INPUTS
            )
            .withColumn("revenue", money.revenue())
            .groupBy(hour_start(F.col("changed_at")).alias("hour_start"), "region")
            .agg(measures.rows().alias("orders"), measures.revenue())
        )
        return {
            "hours": to_keyed_table(hourly_df, self._hours),
            "late": to_table(
                new_orders(changes.filter(is_late)), f"{self.folder}/late"
            ),
        }

    def read(self) -> DataFrame:
        return self._hours.read()

    def late_orders(self) -> DataFrame:
        """Return the insert events that arrived too late to be aggregated."""
        return read_table_or_empty(self.spark, f"{self.folder}/late", CHANGE_SCHEMA)


class DailyTopProducts(StreamJob):
    """Maintains the daily top ``n`` products by net revenue, re-ranking only days a batch updates.

    Totals are stored for all products, since a late order can move any of them into or out of the
    top ``n``.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = 10):
        super().__init__(spark, folder)
        self._n = n
        self._sales = KeyedTable(
            spark,
            f"{folder}/sales",
            f"day date, {_SALES_SCHEMA}",
            ["day", *PRODUCT_KEYS],
        )
        self._lists = KeyedTable(
            spark,
            f"{folder}/lists",
            f"day date, position int, {_SALES_SCHEMA}",
            ["day", "position"],
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        daily_sales_df = (
            new_orders(
                changes,
                "changed_at",
                *PRODUCT_KEYS,
                *money.REVENUE_INPUTS,
                "shipping_cost",
            )
            .withColumn("net_revenue", money.net_revenue())
            .groupBy(F.col("changed_at").cast("date").alias("day"), *PRODUCT_KEYS)
            .agg(measures.units_sold(), measures.net_revenue())
        )
        return {
            "lists": to_keyed_table(daily_sales_df, self._sales, then=self._publish)
        }

    def _publish(self, batch_id: int, updated_df: DataFrame) -> None:
        affected_sales_df = self._sales.lookup(updated_df.select("day").distinct())
        order_by = [F.desc("net_revenue"), *PRODUCT_KEYS]
        self._lists.upsert(
            batch_id, top_per_group(affected_sales_df, ["day"], order_by, self._n)
        )

    def read(self) -> DataFrame:
        return self._lists.read()
