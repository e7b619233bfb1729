"""Convert change batches into signed order rows (deltas) for incremental aggregation.

When an order changes, its previous rows are retracted with sign -1 and its new row is added with
sign 1. Summing these deltas gives the same totals as a full recomputation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.changes.feed import is_delete, change_sort_key
from orderloom.functions import measures
from orderloom.operators.enrich import enrich
from orderloom.operators.joins import filter_by_keys
from orderloom.schema import CHANGE_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from orderloom.sinks.batches import OPENING_BATCH, BatchLog, KeyedTable

# An order's state transition: its latest change (after) and the change it supersedes (before).
_TRANSITION_SCHEMA = (
    StructType()
    .add("order_id", "string")
    .add("after", CHANGE_SCHEMA)
    .add("before", CHANGE_SCHEMA)
)


def _with_sign(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(*ORDER_COLUMNS, F.lit(sign).alias("sign"))


def _delta_columns() -> dict[str, Column]:
    """Return expressions for a signed row's contribution to each running total.

    Each sum is paired with a non-null count to distinguish an empty sum from a sum of zero.
    """
    is_addition = F.col("sign") > 0

    def apply_sign(value: Column) -> Column:
        return F.zeroifnull(F.when(is_addition, value).otherwise(-value))

    def count_delta(column: str) -> Column:
        return apply_sign(F.col(column).isNotNull().cast("int"))

    return {
        "n_rows": F.col("sign"),
        "orders": count_delta("order_id"),
        "total_returns": apply_sign(F.col("is_returned")),
        "revenue_sum": apply_sign(F.col("revenue")),
        "revenue_rows": count_delta("revenue"),
        "net_revenue_sum": apply_sign(F.col("net_revenue")),
        "net_revenue_rows": count_delta("net_revenue"),
        "discount_sum": apply_sign(measures.summable_discount()),
        "discount_rows": count_delta("discount"),
    }


def _compute_deltas(signed_orders: DataFrame) -> DataFrame:
    return enrich(signed_orders).withColumns(_delta_columns())


def compute_initial_deltas(orders: DataFrame) -> DataFrame:
    """Compute the deltas that seed the totals from the initial order snapshot."""
    return _compute_deltas(_with_sign(orders, 1))


def revenue_columns() -> dict[str, Column]:
    """Derive ``revenue`` and ``net_revenue`` from summed deltas; null if there are no values."""
    return {
        metric: F.when(F.col(f"{metric}_rows") > 0, F.col(f"{metric}_sum"))
        for metric in ("revenue", "net_revenue")
    }


class OrderLedger:
    """Tracks the latest change per order across batches, including deletes.

    Args:
        initial_orders: the order snapshot before any changes. The first batch stores it sorted
            by id, and each order is looked up there the first time it changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial_orders: DataFrame | None = None
    ):
        self._turns = KeyedTable(spark, path, _TRANSITION_SCHEMA, ["order_id"])
        self._opening_orders = initial_orders
        self._by_id = BatchLog(
            spark, f"{path}/opening", ORDER_SCHEMA, sort_by=["order_id"]
        )

    def apply(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Record a batch and return its deltas, ignoring stale and duplicate changes."""
        transitions = self._turns.upsert(batch_id, self._turns_from(batch_id, changes))

        def get_signed_orders(change_column: str, sign: int) -> DataFrame:
            return _with_sign(
                transitions.select(f"{change_column}.*").filter(~is_delete()), sign
            )

        signed_orders = get_signed_orders("after", 1).union(
            get_signed_orders("before", -1)
        )
        if self._opening_orders is not None:
            first_seen_ids = transitions.filter(F.col("before").isNull()).select(
                "order_id"
            )
            signed_orders = signed_orders.union(
                _with_sign(self._opening_rows(first_seen_ids), -1)
            )
        return _compute_deltas(signed_orders)

    def _opening_rows(self, order_ids: DataFrame) -> DataFrame:
        # Include the input partition id in the range key so a hot key can span multiple files.
        partitioned = (
            self._opening_orders.dropna(subset="order_id")
            .withColumn("_read_by", F.spark_partition_id())
            .repartitionByRange("order_id", "_read_by")
        )
        return filter_by_keys(
            self._by_id.append(OPENING_BATCH, partitioned), order_ids, is_sorted=True
        )

    def _turns_from(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Return transitions for orders whose latest change is new in this batch."""
        prior_state = self._turns.lookup(
            changes.select("order_id").distinct(), before=batch_id
        )
        candidates = changes.unionByName(
            prior_state.select("after.*", F.col("after").alias("before")),
            allowMissingColumns=True,
        )
        transitions = candidates.groupBy("order_id").agg(
            F.max_by(F.struct(*CHANGE_SCHEMA.names), change_sort_key()).alias("after"),
            F.first("before", ignorenulls=True).alias("before"),
        )
        return transitions.filter(
            ~F.col("after.change_id").eqNullSafe(F.col("before.change_id"))
        )
