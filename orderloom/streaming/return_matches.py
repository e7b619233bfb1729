"""Join the stream of logged returns to the stream of new orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.text import upper_key
from orderloom.operators.joins import join_null_safe
from orderloom.scratch import materialize
from orderloom.sinks.batches import BatchLog, KeyedTable
from orderloom.streaming.feeds import inserts
from orderloom.streaming.job import StreamJob, for_each_batch

_MATCH_COLUMNS = (
    "entry_id bigint, change_id bigint, order_id string, product_name string, "
    "ordered_at timestamp_ntz, logged_at timestamp_ntz, units_returned bigint"
)
_ORDER_SIDE_COLUMNS = [
    "order_key",
    "change_id",
    "order_id",
    "product_name",
    "ordered_at",
]
_RETURN_SIDE_COLUMNS = ["order_key", "entry_id", "logged_at", "units_returned"]


class ReturnMatches(StreamJob):
    """Joins each return to its order's insert event and appends matches within the return period.

    Either side may arrive first, arbitrarily late or more than once. Id matching ignores case and
    surrounding spaces.

    A stream-stream join would permanently pin each id to one state partition. Instead, previously
    seen rows are stored in a table and each batch runs a regular join, so adaptive query execution
    can split whichever join key is skewed in that batch.
    """

    def __init__(self, spark: SparkSession, folder: str, return_days: int = 30):
        super().__init__(spark, folder)
        self._return_period = timedelta(days=return_days)
        self._seen = KeyedTable(
            spark,
            f"{folder}/seen",
            f"order_key string, {_MATCH_COLUMNS}",
            ["order_key", "change_id", "entry_id"],
        )
        self._matches = BatchLog(spark, f"{folder}/matches", _MATCH_COLUMNS)

    def sinks(
        self, changes: DataFrame, returns_log: DataFrame
    ) -> dict[str, DataStreamWriter]:
        orders = inserts(changes).withColumnRenamed("changed_at", "ordered_at")
        returns = returns_log.dropna(subset=["order_id", "logged_at"])
        orders, returns = (
            df.withColumn("order_key", upper_key("order_id")).select(*columns)
            for df, columns in (
                (orders, _ORDER_SIDE_COLUMNS),
                (returns, _RETURN_SIDE_COLUMNS),
            )
        )
        combined_df = orders.unionByName(returns, allowMissingColumns=True)
        return {"matches": for_each_batch(combined_df, self._apply)}

    def _match(self, returns: DataFrame, orders: DataFrame) -> DataFrame:
        ordered_at = F.col("ordered_at")
        return (
            returns.filter(F.col("change_id").isNull())
            .select(*_RETURN_SIDE_COLUMNS)
            .join(
                orders.dropna(subset="change_id").select(*_ORDER_SIDE_COLUMNS),
                "order_key",
            )
            .filter(
                F.col("logged_at").between(ordered_at, ordered_at + self._return_period)
            )
        )

    def _apply(self, batch_id: int, batch_df: DataFrame) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        seen_df = self._seen.lookup(
            deduplicated_df.select("order_key").distinct(), before=batch_id
        )
        seen_df = materialize(seen_df) if seen_df.inputFiles() else seen_df
        unseen_df = join_null_safe(
            deduplicated_df, seen_df, self._seen.keys, "left_anti"
        )
        new_df = self._seen.upsert(batch_id, unseen_df).select(*seen_df.columns)
        matches = self._match(new_df, new_df.union(seen_df)).union(
            self._match(seen_df, new_df)
        )
        self._matches.append(batch_id, matches)

    def read(self) -> DataFrame:
        return self._matches.read()
