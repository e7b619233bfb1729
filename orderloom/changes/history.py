"""Order version history (SCD Type 2) for point-in-time queries and restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.changes.feed import is_delete
from orderloom.functions import money
from orderloom.functions.periods import month_label, month_start
from orderloom.operators.ordering import sliced_window
from orderloom.schema import ORDER_COLUMNS
from orderloom.scratch import materialize

# An order is a hot key if its change count exceeds both this row limit and this fraction of the
# feed. The fraction caps the number of hot keys at 100,000, which is small enough to broadcast.
WINDOW_ROWS = 10_000
_HOT_KEY_FRACTION = 1e-5


def _find_hot_order_keys(changes: DataFrame, window_rows: int) -> DataFrame:
    threshold = max(window_rows, changes.count() * _HOT_KEY_FRACTION)
    counts = changes.groupBy("order_id").count()
    return F.broadcast(materialize(counts.filter(F.col("count") > threshold)))


def build_order_versions(
    changes: DataFrame, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Build one version per non-delete change, valid until the order's next change of any type.

    Versions are numbered from 1 per order, and ``valid_to`` is null for the current version.
    Most orders use a regular window; hot keys are split across tasks to mitigate skew.
    """
    sort_columns = ["changed_at", "change_id"]
    version_increment = (~is_delete()).cast("int")
    hot_keys = _find_hot_order_keys(changes, window_rows)

    # Partition by order id so that deduplication and the window share a single shuffle.
    regular_changes = (
        changes.join(hot_keys, "order_id", "left_anti")
        .repartition("order_id")
        .distinct()
    )
    window = Window.partitionBy("order_id").orderBy(*sort_columns)
    versions = regular_changes.withColumns(
        {
            "version": F.sum(version_increment).over(window),
            "valid_to": F.lead("changed_at").over(window),
        }
    )
    if not hot_keys.isEmpty():
        hot_key_versions = sliced_window(
            changes.join(hot_keys, "order_id", "left_semi").distinct(),
            ["order_id"],
            sort_columns,
            running={"version": version_increment},
            upcoming={"valid_to": F.col("changed_at")},
        )
        versions = versions.unionByName(hot_key_versions)
    return versions.filter(~is_delete()).select(
        *ORDER_COLUMNS,
        F.col("version").cast("int"),
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def as_of(versions: DataFrame, timestamp: Column) -> DataFrame:
    """Return a snapshot of the orders as of ``timestamp``, a ``timestamp_ntz`` column."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return versions.filter((F.col("valid_from") <= timestamp) & not_expired).select(
        *ORDER_COLUMNS
    )


def monthly_restatements(initial_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Restate each order ``month`` as of every month end in the feed since it first had a row.

    A row contributes a positive delta when it becomes valid and a negative one when superseded.
    Cumulative sums of the deltas give all month-end totals without computing each snapshot.
    """
    change_month = month_start(F.col("changed_at").cast("date"))
    first_month, last_month = (
        F.lit(month).cast("date")
        for month in changes.agg(F.min(change_month), F.max(change_month)).first()
    )
    superseded = materialize(
        changes.groupBy("order_id").agg(F.min("changed_at").alias("valid_to"))
    )
    versions = initial_orders.join(superseded, "order_id", "left").unionByName(
        build_order_versions(changes), allowMissingColumns=True
    )
    bounds = ["valid_from", "valid_to"]
    is_addition = F.col("end") == "valid_from"
    events = (
        versions.withColumns(
            {bound: month_start(F.col(bound).cast("date")) for bound in bounds}
        )
        .groupBy(month_start("date").alias("start"), *bounds)
        .agg(F.count("*").alias("n_rows"), F.sum(money.revenue()).alias("revenue"))
        .unpivot(["start", "n_rows", "revenue"], bounds, "end", "as_of")
        .filter(is_addition | F.col("as_of").isNotNull())
    )
    sign = F.when(is_addition, 1).otherwise(-1)
    deltas = materialize(
        events.groupBy("start", "as_of").agg(
            *[
                F.sum(sign * F.col(metric)).alias(metric)
                for metric in ("n_rows", "revenue")
            ]
        )
    )
    first_as_of = F.min(F.coalesce("as_of", first_month))
    as_of_months = F.sequence("since", last_month, F.make_ym_interval(months=F.lit(1)))
    zero_deltas = (
        deltas.groupBy("start")
        .agg(first_as_of.alias("since"))
        .select("start", F.explode(as_of_months).alias("as_of"), F.lit(0), F.lit(0))
    )
    # Initial orders have a null valid_from, so they sort before the first month of changes.
    cumulative_window = Window.partitionBy("start").orderBy("as_of")
    return (
        deltas.union(zero_deltas)
        .groupBy("start", "as_of")
        .agg(*[F.sum(metric).alias(metric) for metric in ("n_rows", "revenue")])
        .select(
            month_label("start").alias("month"),
            month_label("as_of").alias("as_of_month"),
            F.sum("n_rows").over(cumulative_window).alias("n_rows"),
            money.zero_if_null(F.sum("revenue").over(cumulative_window)).alias(
                "revenue"
            ),
            money.zero_if_null("revenue").alias("revenue_change"),
        )
        .dropna(subset="as_of_month")
    )
