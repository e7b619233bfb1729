"""Change data capture (CDC) queries over the change feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.changes import delays, history
from orderloom.changes.merge import merge_changes
from orderloom.changes.monthly_trend import MonthlyTrend
from orderloom.functions.periods import month_start
from orderloom.operators.enrich import enrich
from orderloom.schema import ORDER_COLUMNS
from orderloom.scratch import output_path
from orderloom.sinks.month_store import MonthStore
from orderloom.sinks.tables import replace_table
from orderloom.sources import shop


def orders_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders table, merge the full change feed into it, and return the result.

    Only month partitions that changed orders leave or enter are rewritten, avoiding a full reload.
    """
    store = MonthStore(spark, output_path(spark, "merged_orders"))
    store.replace_all(shop.orders(spark, data_dir))
    merge_changes(store, shop.changes(spark, data_dir), merge_id=0)
    return store.read().select(*ORDER_COLUMNS)


def monthly_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the monthly trend, applying one batch of changes per arrival month.

    The result matches a full recomputation, but each batch writes only the affected months.
    """
    trend = MonthlyTrend(
        shop.orders(spark, data_dir), output_path(spark, "monthly_trend")
    )
    changes = shop.changes(spark, data_dir)
    received_at = F.col("received_at")
    arrival_month = month_start(received_at.cast("date"))
    for batch_id, (month,) in enumerate(
        sorted(changes.select(arrival_month).distinct().collect())
    ):
        start, end = (
            F.add_months(F.lit(month), n).cast("timestamp_ntz") for n in (0, 1)
        )
        trend.apply(
            batch_id, changes.filter((received_at >= start) & (received_at < end))
        )
    return trend.read()


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of changed orders and return validity intervals and revenue.

    The history supports point-in-time calculation of any metric.
    """
    versions = enrich(history.build_order_versions(shop.changes(spark, data_dir)))
    return replace_table(versions, output_path(spark, "order_history")).select(
        "order_id",
        "version",
        "change_id",
        "valid_from",
        "valid_to",
        "revenue",
        "is_returned",
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's revenue as of later month ends, restated as corrections arrived.

    This explains why a closed month no longer matches an earlier report.
    """
    return history.monthly_restatements(
        shop.orders(spark, data_dir), shop.changes(spark, data_dir)
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival latency and duplicate deliveries for each day's changes.

    The latency indicates how long to wait before treating a day's live metrics as final.
    """
    return delays.feed_delays(shop.changes(spark, data_dir))
