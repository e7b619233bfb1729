"""Predict the probability that a customer orders again within a given horizon.

The model is trained on historical snapshots with known outcomes. Features describe each customer's
purchases up to the snapshot date; the label is whether they ordered within the following horizon.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.customers import filter_attributable_orders
from orderloom.models.logistic import fit_logistic, predict_probability
from orderloom.scratch import materialize

_DAYS_PER_YEAR = 365


def _summarize_purchase_history(
    visits: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Compute purchase features and the label for each customer who had ordered by ``as_of``."""
    age = F.datediff(F.lit(as_of), "date")
    is_historical = age >= 0
    return (
        visits.groupBy("customer_id")
        .agg(
            F.max(F.when(is_historical, F.col("date"))).alias("last_date"),
            F.min(F.when(is_historical, age)).alias("idle_days"),
            F.max(age).alias("tenure_days"),
            F.count_if(is_historical).alias("visits"),
            F.count_if(is_historical & (age < _DAYS_PER_YEAR)).alias("visits_in_year"),
            F.count_if(is_historical & (age < horizon_days)).alias("recent_visits"),
            F.max(age.between(-horizon_days, -1).cast("int")).alias("ordered_again"),
        )
        .filter(F.col("visits") > 0)
    )


def _features() -> list[Column]:
    # Pad the active period by 30 days so that a single visit does not imply daily purchases.
    avg_interval = (F.col("tenure_days") - F.col("idle_days") + 30) / F.col("visits")
    feature_cols = [
        "idle_days",
        "tenure_days",
        "visits",
        "visits_in_year",
        "recent_visits",
    ]
    return [
        F.log1p(value) for value in (*feature_cols, F.col("idle_days") / avg_interval)
    ]


def score_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Score every customer who had ordered by ``cutoff``, using only data up to that date.

    ``ordered_again`` is the actual outcome after the cutoff, included for evaluation.
    """
    visits = materialize(
        filter_attributable_orders(orders).select("customer_id", "date").distinct()
    )
    history = visits.filter(F.col("date") <= cutoff)
    # Train on the latest snapshot with a fully observed label and on the same season last year.
    snapshot_ages = sorted({horizon_days, max(horizon_days, _DAYS_PER_YEAR)})
    snapshots = [
        _summarize_purchase_history(history, cutoff - timedelta(age), horizon_days)
        for age in snapshot_ages
    ]
    model = fit_logistic(
        reduce(DataFrame.union, snapshots), _features(), "ordered_again"
    )
    return _summarize_purchase_history(visits, cutoff, horizon_days).select(
        "customer_id",
        "last_date",
        "ordered_again",
        predict_probability(model, _features()).alias("reorder_probability"),
    )
