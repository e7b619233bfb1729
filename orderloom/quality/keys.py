"""Detect primary key violations on ``order_id`` and enforce uniqueness on load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions import measures
from orderloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_for_reuse,
    join_null_safe,
)
from orderloom.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderloom.scratch import materialize, scratch_scope
from orderloom.sinks.tables import append_to_table, read_table_or_empty

KEYED_SCHEMA = StructType(list(ORDER_SCHEMA)).add("copies", "long")


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Return non-null order IDs that occur on multiple rows, whether or not the rows match."""
    counts = orders.dropna(subset="order_id").groupBy("order_id").agg(measures.rows())
    return counts.filter(F.col("n_rows") > 1)


def load_keyed(
    orders: DataFrame,
    table_path: str,
    conflict_path: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Append orders while keeping ``order_id`` unique; return the target and conflict tables.

    Identical rows are deduplicated and counted in ``copies``. Differing rows that share an ID all
    go to the conflict table, as there is no way to tell which is correct. Previously loaded rows
    stay in place. Rows already in either table are skipped, so the load is idempotent.

    Full rows are shuffled once if the duplicate IDs exceed ``max_broadcast_bytes``. Otherwise,
    only rows with a duplicate or null ID are shuffled.
    """
    spark = orders.sparkSession
    target_rows = read_table_or_empty(spark, table_path, KEYED_SCHEMA)
    existing_rows = target_rows.union(
        read_table_or_empty(spark, conflict_path, KEYED_SCHEMA)
    )

    def find_key_collisions(df: DataFrame) -> DataFrame:
        ids = df.select("order_id").union(existing_rows.select("order_id"))
        return materialize(find_duplicate_order_ids(ids))

    with scratch_scope(spark):
        # Most rows have a unique ID. Only the rest need a full-row comparison.
        incoming_rows = orders.select(*ORDER_COLUMNS)
        with_counts = join_for_reuse(
            incoming_rows,
            find_key_collisions(incoming_rows),
            "order_id",
            max_broadcast_bytes,
        )
        has_unique_id = F.col("order_id").isNotNull() & F.col("n_rows").isNull()
        unique_id_rows = with_counts.filter(has_unique_id).select(
            *ORDER_COLUMNS, F.lit(1).alias("copies")
        )
        duplicate_candidates = with_counts.filter(~has_unique_id)

        deduplicated = duplicate_candidates.groupBy(*ORDER_COLUMNS).agg(
            F.count("*").alias("copies")
        )
        new_rows = materialize(
            join_null_safe(deduplicated, existing_rows, ORDER_COLUMNS, "left_anti")
        )
        conflicting_ids = find_key_collisions(new_rows)
        return (
            append_to_table(
                unique_id_rows.union(
                    new_rows.join(conflicting_ids, "order_id", "anti")
                ),
                table_path,
            ),
            append_to_table(
                new_rows.join(conflicting_ids, "order_id", "semi"), conflict_path
            ),
        )
