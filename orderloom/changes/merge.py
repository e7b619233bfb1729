"""Merge changes into stored orders, rewriting only the affected monthly partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.changes.feed import get_latest_changes, is_delete, change_sort_key
from orderloom.operators.joins import filter_by_keys
from orderloom.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderloom.scratch import materialize, scratch_scope
from orderloom.sinks.batches import BatchLog, KeyedTable
from orderloom.sinks.month_store import MonthStore, get_distinct_months

_APPLIED_SCHEMA = "order_id string, changed_at timestamp_ntz, change_id bigint"


def _get_unapplied_changes(changes: DataFrame, applied: KeyedTable) -> DataFrame:
    """Return the latest change per order, unless it or a newer change was already applied."""
    last_applied = applied.lookup(changes.select("order_id").distinct())
    applied_sort_key = F.col("to_beat")
    return (
        get_latest_changes(changes)
        .join(
            last_applied.select("order_id", change_sort_key().alias("to_beat")),
            "order_id",
            "left",
        )
        .filter(applied_sort_key.isNull() | (change_sort_key() > applied_sort_key))
        .drop(applied_sort_key)
    )


def merge_changes(store: MonthStore, changes: DataFrame, merge_id: int) -> None:
    """Upsert or delete orders in ``store`` according to each order's latest change.

    Stored rows with a null id or no matching change are preserved, including duplicates.
    Late-arriving changes are ignored if a newer change has already been merged.

    Args:
        merge_id: must increase with each new set of changes. Rerunning a completed merge is a
            no-op. Retry an interrupted merge before running any other: its output is staged under
            ``_merges`` in the store first, so the retry can recover partially overwritten months.
    """
    spark = store.spark
    staged = BatchLog(spark, f"{store.path}/_merges/staged", ORDER_SCHEMA)
    applied = KeyedTable(
        spark, f"{store.path}/_merges/applied", _APPLIED_SCHEMA, ["order_id"]
    )
    if applied.holds(merge_id):
        return

    with scratch_scope(spark):
        pending_changes = materialize(_get_unapplied_changes(changes, applied))
        changed_ids = pending_changes.select("order_id")
        upserts = pending_changes.filter(~is_delete()).select(*ORDER_COLUMNS)
        superseded = filter_by_keys(store.read(), changed_ids).select(*ORDER_COLUMNS)
        affected_months = get_distinct_months(upserts.union(superseded))

        unchanged = store.read(affected_months).join(
            changed_ids, "order_id", "left_anti"
        )
        merged = staged.append(
            merge_id, unchanged.select(*ORDER_COLUMNS).union(upserts)
        )
        store.replace_months(merged)
        for month in affected_months - get_distinct_months(merged):
            store.empty_month(month)
        applied.upsert(merge_id, pending_changes)
