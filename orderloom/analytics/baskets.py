"""Market basket analysis. A basket is all orders with the same customer, date and city."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ratios
from orderloom.operators.cooccurrence import Cooccurrence
from orderloom.scratch import materialize

BASKET_KEY_COLUMNS = ("customer_id", "date", "city")


def _build_basket_cooccurrence(orders: DataFrame) -> Cooccurrence:
    return Cooccurrence(
        orders.dropna(subset=[*BASKET_KEY_COLUMNS, "product_id"]),
        BASKET_KEY_COLUMNS,
        "product_id",
    )


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in two or more baskets.

    A lift above 1 means the pair occurs more often than expected by chance.
    """
    baskets = _build_basket_cooccurrence(orders)
    lift_denominator = F.col("item_groups").cast("double") * F.col("partner_groups")
    return baskets.repeated_pairs().select(
        F.col("item").alias("product_a"),
        F.col("partner").alias("product_b"),
        F.col("shared").alias("baskets"),
        F.col("item_groups").alias("baskets_a"),
        F.col("partner_groups").alias("baskets_b"),
        (F.col("shared") * float(baskets.count_groups()) / lift_denominator).alias(
            "lift"
        ),
    )


def basket_centrality(
    orders: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the product co-occurrence graph; the most central products score highest."""
    baskets = _build_basket_cooccurrence(orders)
    scores = baskets.neighbour_counts().join(
        baskets.pagerank(iterations, damping), "item"
    )
    return scores.withColumnRenamed("item", "product_id")


def frequent_sub_category_sets(
    orders: DataFrame, min_support: Fraction = Fraction(3, 100)
) -> DataFrame:
    """Return the sub-category itemsets bought by at least a ``min_support`` share of customers."""
    purchases = materialize(
        orders.select("customer_id", "sub_category").dropna().distinct()
    )
    customer_count = purchases.select("customer_id").distinct().count()
    min_count = ceil(min_support * customer_count)

    # A frequent itemset can only contain frequent items. There are few of those, so pruning the
    # rest bounds the array size even for the most active customer.
    frequent_items = materialize(
        purchases.groupBy("sub_category").count().filter(F.col("count") >= min_count)
    )
    transactions = materialize(
        purchases.join(frequent_items, "sub_category", "left_semi")
        .groupBy("customer_id")
        .agg(F.collect_list("sub_category").alias("items"))
        .select("items")
    )
    # Subtract 0.5 from the count so that floating-point error cannot shift the threshold.
    adjusted_support = abs(min_count - 0.5) / max(transactions.count(), min_count, 1)
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(transactions)
        .freqItemsets.select(
            F.array_join(F.sort_array("items"), " + ").alias("sub_categories"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("customers"),
            ratios.rate(F.col("freq"), F.lit(customer_count)).alias("support_pct"),
        )
    )
