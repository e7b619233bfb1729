"""Streaming metrics that support retractions from corrections, returns and cancellations.

A streaming aggregation cannot retract a row. These jobs convert each batch into signed deltas and
add them to stored totals, instead of re-aggregating all orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.changes.ledger import (
    OrderLedger,
    compute_initial_deltas,
    revenue_columns,
)
from orderloom.functions.returns import MIN_RATED_ORDERS, severity_band
from orderloom.operators import totals
from orderloom.reports.layout import RESULT_SPECS
from orderloom.schema import PRODUCT_KEYS
from orderloom.scratch import materialize, scratch_scope
from orderloom.sinks.batches import OPENING_BATCH, BatchLog, RunningTotals
from orderloom.streaming.job import StreamJob, for_each_batch

# Running sums stored alongside the KPIs so that the next batch can update them incrementally.
_SUM_TYPES = {
    "n_rows": "bigint",
    "total_returns": "bigint",
    "revenue_sum": "decimal(28,2)",
    "revenue_rows": "bigint",
    "net_revenue_sum": "decimal(28,2)",
    "net_revenue_rows": "bigint",
    "discount_sum": "decimal(28,6)",
    "discount_rows": "bigint",
}
_KPIS_SCHEMA = ", ".join(
    [RESULT_SPECS["kpis"].schema, *[f"{c} {dtype}" for c, dtype in _SUM_TYPES.items()]]
)
_CUSTOMERS_SCHEMA = "customer_id string, n_rows bigint, gained int"
_BANDS_SCHEMA = (
    "product_name string, category string, n_rows bigint, total_returns bigint, "
    "return_rate_pct decimal(5,2), band string"
)


class LiveKpis(StreamJob):
    """Publishes exact KPIs after each batch, covering ``initial_orders`` and all changes so far.

    A row count per customer keeps the distinct customer count exact: a customer is added when
    their row count rises above 0, and removed when it drops back to 0.
    """

    def __init__(self, spark: SparkSession, folder: str, initial_orders: DataFrame):
        super().__init__(spark, folder)
        self._opening_orders = initial_orders
        self._ledger = OrderLedger(spark, f"{folder}/ledger", initial_orders)
        self._customers = RunningTotals(
            spark, f"{folder}/customers", _CUSTOMERS_SCHEMA, ["customer_id"]
        )
        self._published = BatchLog(spark, f"{folder}/kpis", _KPIS_SCHEMA)

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        if not self._published.holds(OPENING_BATCH):
            with scratch_scope(self.spark):
                self._publish(
                    OPENING_BATCH, compute_initial_deltas(self._opening_orders)
                )
        return {"kpis": for_each_batch(changes, self._apply)}

    def _apply(self, batch_id: int, changes: DataFrame) -> None:
        deltas = self._ledger.apply(batch_id, changes)
        self._publish(
            batch_id, materialize(deltas.select("order_id", "customer_id", *_SUM_TYPES))
        )

    def _customers_gained(self, batch_id: int, deltas: DataFrame) -> DataFrame:
        customer_delta = F.col("is_new").cast("int") - (F.col("n_rows") == 0).cast(
            "int"
        )
        with_customer_df = deltas.dropna(subset="customer_id")
        updated_df = self._customers.add(
            batch_id, with_customer_df, derived={"gained": customer_delta}
        )
        return updated_df.select(F.col("gained").alias("unique_customers"))

    def _publish(self, batch_id: int, deltas: DataFrame) -> None:
        # An order's rows are always retracted together, so each id counts once per sign.
        order_signs = deltas.select("order_id", F.col("n_rows").alias("total_orders"))
        order_count_deltas = order_signs.dropna().distinct()
        previous_batch_ids = [n for n in self._published.batch_ids() if n < batch_id]
        combined_df = self._published.read(previous_batch_ids[-1:])
        for delta_df in (
            deltas,
            order_count_deltas,
            self._customers_gained(batch_id, deltas),
        ):
            combined_df = combined_df.unionByName(delta_df, allowMissingColumns=True)
        sum_columns = ("total_orders", "unique_customers", *_SUM_TYPES)
        sums = combined_df.agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns]
        )
        kpis = sums.withColumns(revenue_columns()).select("*", *totals.kpi_columns())
        self._published.append(batch_id, kpis)

    def read(self) -> DataFrame:
        latest_df = self._published.read(self._published.batch_ids()[-1:])
        return RESULT_SPECS["kpis"].in_layout(latest_df, "full")


class LiveReturnBands(StreamJob):
    """Maintains the return rate and severity band of every product with enough current orders."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = OrderLedger(spark, f"{folder}/ledger")
        self._bands = RunningTotals(
            spark, f"{folder}/bands", _BANDS_SCHEMA, PRODUCT_KEYS
        )

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {"bands": for_each_batch(changes, self._apply)}

    def _apply(self, batch_id: int, changes: DataFrame) -> None:
        rate = totals.return_rate()
        derived_columns = {"return_rate_pct": rate, "band": severity_band(rate)}
        self._bands.add(
            batch_id, self._ledger.apply(batch_id, changes), derived_columns
        )

    def read(self) -> DataFrame:
        eligible_df = self._bands.read().filter(F.col("n_rows") >= MIN_RATED_ORDERS)
        return eligible_df.withColumnRenamed("n_rows", "total_orders")
