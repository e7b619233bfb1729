"""Approximate distinct counts using mergeable HyperLogLog (HLL) sketches to avoid shuffling IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.operators.joins import join_repartitioned
from orderloom.operators.ordering import with_position
from orderloom.scratch import materialize

# 2**15 registers: at most 32 KB per sketch, and a standard error of 0.6%.
REGISTER_BITS = 15


def hll_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into an HLL sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), REGISTER_BITS
    )


def estimate_kpi_counts(
    enriched: DataFrame,
    dimensions: Sequence[str] = ("month", "region", "customer_segment"),
) -> DataFrame:
    """Count rows and estimate distinct orders and customers, overall and by each dimension."""
    dimension = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    by_dimension = materialize(
        enriched.groupingSets([[name] for name in dimensions], *dimensions)
        .agg(
            dimension.alias("dimension"),
            F.coalesce(*dimensions).alias("value"),
            measures.rows(),
            hll_sketch("order_id").alias("orders"),
            hll_sketch("customer_id").alias("customers"),
        )
        .drop(*dimensions)
    )
    # Each dimension's groups cover every row exactly once, so any one rolls up to the total.
    overall = by_dimension.filter(F.col("dimension") == dimensions[0]).agg(
        F.lit("all"),
        F.lit(None),
        F.zeroifnull(F.sum("n_rows")),
        F.hll_union_agg("orders"),
        F.hll_union_agg("customers"),
    )
    return by_dimension.union(overall).select(
        "dimension",
        "value",
        "n_rows",
        F.hll_sketch_estimate("orders").alias("orders_estimate"),
        F.hll_sketch_estimate("customers").alias("customers_estimate"),
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build one ``customers`` sketch per region and date."""
    return (
        orders.dropna(subset=["region", "date", "customer_id"])
        .groupBy("region", "date")
        .agg(hll_sketch("customer_id").alias("customers"))
    )


def estimate_active_customers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate daily and trailing-window active customers using only the daily sketches."""
    window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    merged_sketch = F.hll_union_agg("customers").over(window)
    return sketches.select(
        "region",
        "date",
        F.hll_sketch_estimate("customers").alias("customers_day"),
        F.hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d"),
    )


def estimate_customer_overlap(orders: DataFrame) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of sub-categories.

    The self-join uses one sketch per sub-category rather than individual purchases.
    """
    sketches = (
        orders.dropna(subset=["sub_category", "customer_id"])
        .groupBy("sub_category")
        .agg(hll_sketch("customer_id").alias("customers"))
    )
    indexed = materialize(with_position(sketches, [], ["sub_category"]))

    def with_suffix(suffix: str) -> DataFrame:
        return indexed.toDF(*[f"{column}_{suffix}" for column in indexed.columns])

    prior_positions = F.explode(F.sequence(F.lit(1), F.col("position_b") - 1))
    pairs = (
        with_suffix("b")
        .filter(F.col("position_b") > 1)
        .withColumn("position_a", prior_positions)
    )
    union_size = F.hll_sketch_estimate(F.hll_union("customers_a", "customers_b"))
    overlap = (
        F.hll_sketch_estimate("customers_a")
        + F.hll_sketch_estimate("customers_b")
        - union_size
    )
    return join_repartitioned(pairs, with_suffix("a"), ["position_a"]).select(
        "sub_category_a",
        "sub_category_b",
        union_size.alias("either_estimate"),
        F.greatest(F.lit(0), F.least(overlap, union_size)).alias("both_estimate"),
    )
