"""Customer value and behaviour metrics, computed from the enriched orders.

Orders are aggregated to one row per customer and day or month before any window function. This
limits skew: a reseller with a third of all rows has no larger a partition than a daily customer.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures, money, ratios
from orderloom.functions.money import TOTAL_AMOUNT_TYPE
from orderloom.functions.periods import (
    month_label,
    month_start,
    calendar_months_between,
)
from orderloom.operators import totals
from orderloom.operators.ordering import lower_quantiles
from orderloom.scratch import materialize


def filter_attributable_orders(orders: DataFrame) -> DataFrame:
    """Return the rows with a non-null customer id and date."""
    return orders.dropna(subset=["customer_id", "date"])


def customer_value(enriched: DataFrame) -> DataFrame:
    """Return lifetime metrics and the latest non-null segment for each customer."""
    segment = F.col("customer_segment")
    last_date = F.col("last_date")
    recency_key = F.struct(-F.unix_date(last_date), segment)
    has_date_and_segment = last_date.isNotNull() & segment.isNotNull()
    date_aggs = [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    # min_by on a string forces a sort-based aggregate, so pre-aggregate the orders first.
    segment_totals = (
        enriched.dropna(subset="customer_id")
        .groupBy("customer_id", segment)
        .agg(*date_aggs, *totals.order_aggregates())
    )
    customers = segment_totals.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max(last_date).alias("last_date"),
        F.min_by(segment, F.when(has_date_and_segment, recency_key)).alias(
            "latest_segment"
        ),
        *totals.rollup_aggregates(),
    )
    return customers.select(
        "customer_id",
        "first_date",
        "last_date",
        "orders",
        "revenue",
        "net_revenue",
        totals.return_rate(),
        "latest_segment",
    )


def compute_rfm_metrics(enriched: DataFrame) -> DataFrame:
    """Compute recency, frequency (distinct order days) and revenue for each customer.

    Recency is the number of days from the customer's last order to the shop's latest order.
    """
    customers = materialize(
        filter_attributable_orders(enriched)
        .groupBy("customer_id")
        .agg(
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("order_days"),
            money.zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )
    (as_of_date,) = customers.agg(F.max("last_date")).first()
    recency = F.datediff(F.lit(as_of_date), "last_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "order_days", "revenue"
    )


def rfm_scores(enriched: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``num_buckets`` by the share of customers ranking strictly lower.

    A score increases by one for each exact quantile that the value exceeds, so only those cut
    points are computed and no global ranking is needed.
    """
    customers = compute_rfm_metrics(enriched)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_days"),
        "m_score": F.col("revenue"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quantiles = {
        f"cut_{bucket}": Fraction(bucket, num_buckets)
        for bucket in range(1, num_buckets)
    }
    quantile_rows = lower_quantiles(
        metric_values, ["score"], "merit", quantiles
    ).collect()
    cut_points = {score: cuts for score, *cuts in quantile_rows}

    def assign_bucket(score: str) -> Column:
        exceeded_flags = [
            (metrics[score] > cut).cast("int") for cut in cut_points.get(score, [])
        ]
        return sum(exceeded_flags, F.lit(1))

    return customers.withColumns({score: assign_bucket(score) for score in metrics})


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    active_months = (
        filter_attributable_orders(enriched)
        .groupBy("customer_id", month_start("date").alias("start"))
        .agg(measures.revenue())
        .withColumn("cohort", F.min("start").over(Window.partitionBy("customer_id")))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        active_months.groupBy("cohort", "start")
        .agg(F.count("*").alias("customers"), measures.revenue())
        .select(
            month_label("cohort").alias("cohort_month"),
            calendar_months_between("cohort", "start").alias("months_since"),
            "customers",
            ratios.rate(F.col("customers"), cohort_size).alias("retention_pct"),
            F.col("revenue").cast(TOTAL_AMOUNT_TYPE),
        )
    )


def segment_moves(orders: DataFrame) -> DataFrame:
    """Count customers per month whose most frequent segment changed since their last active month."""
    segment = F.col("customer_segment")
    customer_window = Window.partitionBy("customer_id").orderBy("start")
    return (
        filter_attributable_orders(orders)
        .filter(segment.isNotNull())
        .groupBy("customer_id", month_start("date").alias("start"), segment)
        .count()
        .groupBy("customer_id", "start")
        .agg(F.min_by(segment, F.struct(-F.col("count"), segment)).alias("to_segment"))
        .withColumn("from_segment", F.lag("to_segment").over(customer_window))
        .filter(F.col("from_segment") != F.col("to_segment"))
        .groupBy(month_label("start").alias("month"), "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )


def customer_flows(orders: DataFrame) -> DataFrame:
    """Count new, retained, won-back and lapsed customers per month.

    A customer lapses in the first inactive month after an active one. Months after the shop's
    latest order are not reported.
    """
    valid_orders = filter_attributable_orders(orders)
    start = F.col("start")
    customer_window = Window.partitionBy("customer_id").orderBy(start)
    gap = calendar_months_between(F.lag(start).over(customer_window), start)
    status = (
        F.when(gap.isNull(), "new").when(gap == 1, "retained").otherwise("won_back")
    )
    is_active_next_month = (
        F.lead(start).over(customer_window).eqNullSafe(F.add_months(start, 1))
    )
    active_event = F.struct(start.alias("day"), F.col("arrival").alias("flow"))
    lapse_event = F.struct(
        F.add_months(start, 1).alias("day"), F.lit("lapsed").alias("flow")
    )
    events = F.array(active_event, F.when(~F.col("stays"), lapse_event))
    flows = ("new", "retained", "won_back", "lapsed")
    return (
        valid_orders.select("customer_id", month_start("date").alias("start"))
        .distinct()
        .withColumns({"arrival": status, "stays": is_active_next_month})
        .select(F.inline(events))
        .filter(F.col("day") <= valid_orders.agg(F.max("date")).scalar())
        .groupBy("day")
        .agg(*[F.count_if(F.col("flow") == flow).alias(flow) for flow in flows])
        .select(month_label("day").alias("month"), *flows)
    )
