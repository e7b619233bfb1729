"""Return analytics: reasons, return rate trends and impact on customer retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.customers import filter_attributable_orders
from orderloom.functions import measures, ratios
from orderloom.functions.periods import month_label, month_start
from orderloom.functions.returns import MIN_RATED_ORDERS, severity_band
from orderloom.functions.text import lower_key, upper_key
from orderloom.schema import PRODUCT_KEYS
from orderloom.scratch import materialize
from orderloom.session import tasks_for


def return_reasons(orders: DataFrame, returns_log: DataFrame) -> DataFrame:
    """Compute entry count, returned units and median days to return per category and reason."""
    order_key = upper_key("order_id").alias("order_key")
    entries = materialize(
        returns_log.dropna(subset="order_id")
        .groupBy(
            order_key,
            F.nullif(lower_key("reason"), F.lit("")).alias("reason"),
            F.col("logged_at").cast("date").alias("logged_on"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.try_sum("units_returned").alias("units_returned"),
        )
    )
    order_lookup = orders.groupBy(order_key).agg(
        F.min("date").alias("ordered_on"), F.min("category").alias("category")
    )
    delay_days = F.datediff("logged_on", "ordered_on")
    sum_exprs = [
        F.try_sum(metric).alias(metric) for metric in ("entries", "units_returned")
    ]
    by_delay = (
        entries.join(order_lookup, "order_key")
        .groupBy(
            "category", "reason", F.when(delay_days >= 0, delay_days).alias("delay")
        )
        .agg(*sum_exprs)
    )

    # Each window partition has one row per delay in days, so the date range bounds its size.
    window = Window.partitionBy("category", "reason")
    valid_count = F.sum(F.when(F.col("delay").isNotNull(), F.col("entries")))
    is_upper_half = valid_count.over(window.orderBy("delay")) * 2 >= valid_count.over(
        window
    )
    return (
        by_delay.withColumn("upper_half_delay", F.when(is_upper_half, F.col("delay")))
        .groupBy("category", "reason")
        .agg(*sum_exprs, F.min("upper_half_delay").alias("median_days"))
    )


def return_maturity(
    orders: DataFrame, returns_log: DataFrame, horizons: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Compute the percentage of each month's orders first returned within each horizon, in days.

    Entries dated before their order are ignored as data entry errors. A percentage is null until
    the returns log covers the full horizon after the month's last order.
    """
    order_key = upper_key("order_id").alias("order_key")
    entries = returns_log.select(
        order_key, F.col("logged_at").cast("date").alias("logged_on")
    )
    # Both sides have one row per order, so each task builds a hash table from only its partition
    # of the returns log and streams the orders through it into the monthly aggregation.
    num_partitions = tasks_for(orders, returns_log)
    ordered_on = F.col("ordered_on")
    return_dates = (
        entries.groupBy("order_key")
        .agg(F.collect_set("logged_on").alias("days"))
        .repartition(num_partitions, "order_key")
    )
    first_return_date = F.array_min(F.filter("days", lambda day: day >= ordered_on))
    monthly_counts = (
        orders.groupBy(order_key)
        .agg(F.min("date").alias("ordered_on"))
        .filter((F.col("order_key") != "") & ordered_on.isNotNull())
        .repartition(num_partitions, "order_key")
        .join(return_dates.hint("shuffle_hash"), "order_key", "left")
        .withColumn("delay", F.datediff(first_return_date, ordered_on))
        .groupBy(month_start("ordered_on").alias("start"))
        .agg(
            F.count("*").alias("orders"),
            F.max("ordered_on").alias("last_order"),
            *[
                F.count_if(F.col("delay") <= days).alias(f"within_{days}")
                for days in horizons
            ],
        )
    )
    (last_log_date,) = entries.agg(F.max("logged_on")).first()

    def return_rate_within(days: int) -> Column:
        is_mature = F.datediff(F.lit(last_log_date), "last_order") >= days
        rate = ratios.rate(F.col(f"within_{days}"), F.col("orders"))
        return F.when(is_mature, rate).alias(f"returned_{days}d_pct")

    return monthly_counts.select(
        month_label("start").alias("month"),
        "orders",
        *map(return_rate_within, horizons),
    )


def return_band_changes(
    enriched: DataFrame, min_orders: int = MIN_RATED_ORDERS
) -> DataFrame:
    """Find product-months whose severity band differs from the previous calendar month's."""
    rate = F.col("return_rate_pct")
    previous_rate = F.col("previous_rate_pct")
    window = Window.partitionBy(*PRODUCT_KEYS).orderBy("start")
    is_consecutive = F.lag("start").over(window) == F.add_months("start", -1)
    return (
        enriched.dropna(subset="date")
        .groupBy(*PRODUCT_KEYS, month_start("date").alias("start"))
        .agg(measures.orders().alias("total_orders"), measures.return_rate())
        .filter(F.col("total_orders") >= min_orders)
        .withColumn(
            "previous_rate_pct", F.when(is_consecutive, F.lag(rate).over(window))
        )
        .filter(
            previous_rate.isNotNull()
            & (severity_band(rate) != severity_band(previous_rate))
        )
        .select(
            *PRODUCT_KEYS,
            month_label("start").alias("month"),
            "total_orders",
            rate,
            severity_band(rate).alias("band"),
            previous_rate,
            severity_band(previous_rate).alias("previous_band"),
        )
    )


def reorder_after_return(enriched: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Compute monthly reorder rate and average days to reorder, with and without a return.

    A visit is one customer's orders on one date. Visits less than ``horizon_days`` before the
    latest order date are excluded because their observation window is incomplete.
    """
    next_order_date = F.lead("date").over(
        Window.partitionBy("customer_id").orderBy("date")
    )
    gap_days = F.datediff(next_order_date, "date")
    attributable_orders = filter_attributable_orders(enriched)
    latest_date = attributable_orders.agg(F.max("date")).scalar()
    visits, reorders = F.count("*"), F.count("gap")
    return (
        attributable_orders.groupBy("customer_id", "date")
        .agg((F.max("is_returned") == 1).alias("had_return"))
        .withColumn("gap", F.when(gap_days <= horizon_days, gap_days))
        .filter(F.datediff(latest_date, "date") >= horizon_days)
        .groupBy(month_label("date").alias("month"), "had_return")
        .agg(
            visits.alias("visits"),
            reorders.alias("reorders"),
            ratios.rate(reorders, visits).alias("reorder_rate_pct"),
            ratios.safe_divide(F.sum("gap"), reorders, ratios.RATE_TYPE).alias(
                "avg_gap_days"
            ),
        )
    )
