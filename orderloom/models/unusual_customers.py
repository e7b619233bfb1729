"""Rank customers with anomalous returns or discounts for review.

Baselines are computed per category and month, so customers are not penalized for buying frequently
returned products or for shopping during seasonal sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.text import upper_key
from orderloom.operators.joins import join_null_safe
from orderloom.operators.ordering import with_position
from orderloom.scratch import materialize

SIGNALS = ("returns", "discounts", "overclaims")

# Shrinkage for small samples: a customer's mean residual is halved at this many rows.
PRIOR_ROWS = 10


def _extract_signals(enriched: DataFrame, returns_log: DataFrame) -> DataFrame:
    """Extract each row's return flag, discount and overclaim flag (more returned than ordered)."""
    order_key = upper_key("order_id").alias("order_key")
    returns_by_order = materialize(
        returns_log.groupBy(order_key).agg(
            F.zeroifnull(F.try_sum("units_returned")).alias("back")
        )
    )
    units_returned = F.col("back")
    discount = F.col("discount")
    units_ordered = F.abs(F.col("units").cast("double"))
    return (
        enriched.dropna(subset="customer_id")
        .withColumn("order_key", order_key)
        .join(returns_by_order, "order_key", "left")
        .select(
            "customer_id",
            "category",
            "month",
            ((F.col("is_returned") == 1) | units_returned.isNotNull())
            .cast("double")
            .alias("returns"),
            F.when(discount.between(0, 1), discount)
            .otherwise(0)
            .cast("double")
            .alias("discounts"),
            F.when(units_returned > units_ordered, 1.0)
            .otherwise(0.0)
            .alias("overclaims"),
        )
    )


def rank_unusual_customers(enriched: DataFrame, returns_log: DataFrame) -> DataFrame:
    """Rank all customers by anomaly score, highest first.

    Each ``*_excess`` measures how far a signal exceeds the baseline for the customer's orders, in
    standard deviations across customers. ``score`` is the L2 norm of the positive excesses, and
    ``main_signal`` names the largest.
    """
    order_signals = materialize(_extract_signals(enriched, returns_log))
    baseline_keys = ["category", "month"]
    means = [F.avg(signal).alias(f"usual_{signal}") for signal in SIGNALS]
    baselines = materialize(order_signals.groupBy(*baseline_keys).agg(*means))
    weight = F.count("*") + PRIOR_ROWS
    residuals = [
        (F.sum(F.col(s) - F.col(f"usual_{s}")) / weight).alias(s) for s in SIGNALS
    ]
    customers = materialize(
        join_null_safe(order_signals, baselines, baseline_keys)
        .groupBy("customer_id")
        .agg(measures.rows(), *residuals)
    )
    stddevs = customers.agg(*[F.round(F.stddev_pop(s), 12) for s in SIGNALS]).first()
    excesses = {
        signal: F.round(F.col(signal) / stddev, 6) if stddev else F.lit(0.0)
        for signal, stddev in zip(SIGNALS, stddevs)
    }
    score = F.sqrt(
        sum(F.greatest(excess, F.lit(0.0)) ** 2 for excess in excesses.values())
    )
    max_excess = F.greatest(*excesses.values())
    main_signal = F.coalesce(
        *[F.when(excess == max_excess, s) for s, excess in excesses.items()]
    )
    scored = customers.select(
        "customer_id",
        "n_rows",
        *[excess.alias(f"{signal}_excess") for signal, excess in excesses.items()],
        F.when(max_excess > 0, main_signal).alias("main_signal"),
        score.alias("score"),
    )
    return with_position(scored, [], [F.desc("score"), "customer_id"])
