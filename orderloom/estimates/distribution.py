"""Approximate quantiles and heavy hitters, with error bounds that hold for any row order."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.operators.joins import join_null_safe
from orderloom.operators.ordering import lower_quantiles
from orderloom.scratch import materialize

# percentile_approx uses doubles (15 significant digits), so amounts below this limit round-trip
# exactly to two decimal places.
_EXACT_DOUBLE_LIMIT = 10**13


def order_value_quantiles(
    enriched: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate row revenue percentiles per category and month, within ``rank_error`` in rank.

    Each percentile is the revenue of an actual row. Groups containing an amount that could lose
    precision as a double fall back to exact percentiles.
    """
    group_cols = ["category", "month"]
    priced_orders = enriched.dropna(subset="revenue")
    fits_double = F.abs("revenue") < _EXACT_DOUBLE_LIMIT
    safe_revenue = F.when(fits_double, F.col("revenue"))
    values = F.percentile_approx(
        safe_revenue, [p / 100 for p in percentiles], ceil(1 / rank_error)
    )
    estimates = materialize(
        priced_orders.groupBy(*group_cols).agg(
            measures.rows(),
            *[values[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
            F.bool_and(fits_double).alias("is_sound"),
        )
    )
    valid_estimates = estimates.filter("is_sound").drop("is_sound")
    fallback_groups = estimates.filter("NOT is_sound").select(*group_cols, "n_rows")
    if fallback_groups.isEmpty():
        return valid_estimates
    quantiles = {f"p{p}": Fraction(p, 100) for p in percentiles}
    fallback_rows = join_null_safe(priced_orders, fallback_groups, group_cols)
    return valid_estimates.union(
        lower_quantiles(fallback_rows, fallback_groups.columns, "revenue", quantiles)
    )


def heavy_hitters(
    orders: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id"),
    share: float = 0.005,
) -> DataFrame:
    """Find values in at least ``share`` of all rows, in one pass with a fixed number of counters.

    The frequency error is below ``0.1 * share``, so every qualifying value is found and no value
    with a frequency below ``0.8 * share`` is reported.
    """
    threshold = 0.9 * share
    # Few values can exceed the threshold. Reserve one extra slot for null, which is also counted.
    max_candidates = ceil(1 / (0.8 * share)) + 1
    num_counters = ceil(50 / share)
    top_k_aggs = [
        F.call_function(
            "approx_top_k", F.col(name), F.lit(max_candidates), F.lit(num_counters)
        ).alias(name)
        for name in columns
    ]
    return (
        orders.agg(measures.rows(), *top_k_aggs)
        .unpivot("n_rows", list(columns), "column_name", "top")
        .select(
            "n_rows", "column_name", F.inline("top").alias("value", "rows_estimate")
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("rows_estimate") >= F.col("n_rows") * threshold)
        )
        .drop("n_rows")
    )
