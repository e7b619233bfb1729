"""Product rankings, price history and entity resolution. Product cardinality grows with orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures, ratios
from orderloom.functions.periods import month_label, month_start
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_null_safe
from orderloom.operators.ordering import sliced_window, with_position
from orderloom.schema import PRODUCT_KEYS
from orderloom.scratch import materialize


def regional_top_products(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by net revenue per region and month, with prior-month rank."""
    position = F.col("position")
    sales = (
        enriched.dropna(subset=["region", "date"])
        .groupBy("region", month_start("date").alias("start"), *PRODUCT_KEYS)
        .agg(measures.net_revenue())
    )
    ranked = materialize(
        with_position(
            sales, ["region", "start"], [F.desc("net_revenue"), *PRODUCT_KEYS]
        )
    )
    previous_ranks = ranked.select(
        "region",
        F.add_months("start", 1).alias("start"),
        *PRODUCT_KEYS,
        position.alias("previous_position"),
    )
    top_n = ranked.filter(position <= n)
    return join_null_safe(
        top_n, previous_ranks, ["region", "start", *PRODUCT_KEYS], "left"
    ).select(
        "region",
        month_label("start").alias("month"),
        position.cast("int"),
        *PRODUCT_KEYS,
        "net_revenue",
        "previous_position",
    )


def revenue_concentration(
    enriched: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = F.col("revenue")
    running_total = F.col("so_far")
    total = F.col("total")
    ranked = sliced_window(
        enriched.groupBy(*PRODUCT_KEYS).agg(measures.revenue()).filter(revenue > 0),
        [],
        [revenue.desc(), *PRODUCT_KEYS],
        running={"position": F.lit(1), "so_far": revenue},
        overall={"total": revenue},
    )
    scaled_prior_total = (running_total - revenue) * 100
    abc_class = (
        F.when(scaled_prior_total < total * a_pct, "A")
        .when(scaled_prior_total < total * b_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        *PRODUCT_KEYS,
        "position",
        revenue,
        ratios.rate(running_total, total).alias("cumulative_share_pct"),
        abc_class.alias("abc_class"),
    )


def price_history(orders: DataFrame) -> DataFrame:
    """Return each product's price periods: consecutive selling days with the same modal price."""
    price = F.col("unit_price")
    daily_prices = (
        orders.dropna(subset=["product_id", "date"])
        .filter(price > 0)
        .groupBy("product_id", "date", price)
        .count()
        .groupBy("product_id", "date")
        .agg(F.min_by(price, F.struct(-F.col("count"), price)).alias("unit_price"))
    )
    # With one row per selling day, the date range bounds the partition size even for best sellers.
    product_window = Window.partitionBy("product_id")
    ordered_window = product_window.orderBy("date")
    period_starts = daily_prices.withColumns(
        {
            "day_no": F.row_number().over(ordered_window),
            "days": F.count("*").over(product_window),
            "price_before": F.lag(price).over(ordered_window),
        }
    ).filter(~price.eqNullSafe(F.col("price_before")))
    next_start_day_no = F.coalesce(
        F.lead("day_no").over(ordered_window), F.col("days") + 1
    )
    return period_starts.select(
        "product_id",
        F.col("date").alias("valid_from"),
        F.lead("date").over(ordered_window).alias("valid_to"),
        price,
        (next_start_day_no - F.col("day_no")).alias("selling_days"),
    )


def identity_groups(orders: DataFrame) -> DataFrame:
    """Return each product id with the minimum id and size of its connected component.

    Ids that share a name and category are linked to their minimum id rather than pairwise, so a
    name shared by many ids adds only one edge per id.
    """
    listings = materialize(
        orders.select("product_id", *PRODUCT_KEYS)
        .dropna(subset="product_id")
        .distinct()
    )
    complete_listings = listings.dropna()
    min_ids = materialize(
        complete_listings.groupBy(*PRODUCT_KEYS).agg(
            F.min("product_id").alias("first_id")
        )
    )
    edges = complete_listings.join(min_ids, list(PRODUCT_KEYS)).select(
        "product_id", "first_id"
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    non_root_counts = materialize(components.groupBy("group_id").count())
    return (
        listings.select("product_id")
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
        .join(non_root_counts, "group_id", "left")
        .select(
            "product_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
        )
    )
