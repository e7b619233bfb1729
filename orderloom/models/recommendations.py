"""Top-N product recommendations per customer.

Purchase probability is modelled as the customer's affinity for a sub-category (``shelf``) times
the product's share of that sub-category's buyers. Affinity is the customer's purchase distribution,
smoothed towards the global distribution. Within a sub-category, best sellers therefore always rank
first, so the exact top N can be found from the top of a few rankings without scoring every product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.ordering import sliced_window, top_per_group
from orderloom.scratch import materialize

# Weight of the global prior, as a pseudo-count of products purchased by the customer.
PRIOR_PRODUCTS = 2

# Number of entries per page of a ranking. Nearly all customers need only the first page.
PAGE_SIZE = 1024

_GLOBAL_RANKING = "shop"
_RANK_KEYS = ["ranking", "place"]


def _rank_products(history: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, within their most frequent sub-category and globally.

    Returns two rows per product, with the rank in ``place``.
    """
    sub_category_key = F.concat_ws(" ", F.lit("shelf"), "sub_category").alias("shelf")
    sub_categories = (
        history.groupBy("product_id", sub_category_key)
        .count()
        .groupBy("product_id")
        .agg(F.max_by("shelf", F.struct("count", "shelf")).alias("shelf"))
    )
    entries = (
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(sub_categories, "product_id")
        .withColumn("ranking", F.explode(F.array("shelf", F.lit(_GLOBAL_RANKING))))
        .drop("shelf")
    )
    return sliced_window(
        entries,
        ["ranking"],
        [F.desc("buyers"), "product_id"],
        running={"place": F.lit(1)},
        overall={"all_buyers": F.col("buyers")},
    )


def _compute_affinities(purchases: DataFrame, rankings: DataFrame, n: int) -> DataFrame:
    """Compute the score per buyer (``appeal``) and scan ``depth`` for each customer and ranking.

    The depth is ``n`` plus the number of products already purchased, so it covers ``n`` new ones.
    """
    n_purchased = F.count("*")
    customer_weight = F.when(F.col("ranking") == _GLOBAL_RANKING, 0.0).otherwise(
        n_purchased / F.max("all_buyers")
    )
    prior_weight = PRIOR_PRODUCTS / max(purchases.count(), 1)
    return (
        purchases.join(rankings, "product_id")
        .groupBy("customer_id", "ranking")
        .agg(
            (customer_weight + prior_weight).alias("appeal"),
            (n_purchased + n).alias("depth"),
        )
    )


def _explode_page(
    affinities: DataFrame, start_rank: Column, page_size: int
) -> DataFrame:
    """Explode the page at ``start_rank`` into one row per rank (``place``), up to ``depth``."""
    end_rank = F.least(start_rank + page_size - 1, F.col("depth"))
    return affinities.withColumn("place", F.explode(F.sequence(start_rank, end_rank)))


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, page_places: int
) -> DataFrame:
    """Score candidate products for each customer, pruning those that cannot reach the top N."""
    depth = F.col("depth")
    score = F.col("appeal") * F.col("buyers")
    first_pages = materialize(rankings.filter(F.col("place") <= page_places))

    # The score at any ranking's depth is a safe pruning threshold: that ranking alone supplies
    # enough products scoring at least as high.
    threshold = F.zeroifnull(F.max(score).over(Window.partitionBy("customer_id")))
    affinities = materialize(
        affinities.withColumn("place", depth)
        .join(first_pages, _RANK_KEYS, "left")
        .select(*affinities.columns, threshold.alias("bar"))
    )
    page_starts = F.sequence(F.lit(page_places + 1), depth, F.lit(page_places))
    later_pages = (
        affinities.filter(depth > page_places)
        .withColumn("first", F.explode(page_starts))
        .repartition("customer_id", "ranking", "first")
    )
    first_page_products = _explode_page(affinities, F.lit(1), page_places).join(
        first_pages, _RANK_KEYS
    )
    later_page_ranks = _explode_page(later_pages, F.col("first"), page_places).drop(
        "first"
    )
    later_page_products = later_page_ranks.join(rankings.hint("merge"), _RANK_KEYS)
    candidates = first_page_products.unionByName(later_page_products).filter(
        score >= F.col("bar")
    )
    return candidates.select("customer_id", "product_id", score.alias("score"))


def recommend(
    history: DataFrame, n: int = 10, page_places: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``n`` products for each customer, excluding those already purchased."""
    keys = ["customer_id", "product_id"]
    history = history.dropna(subset=keys)
    purchases = materialize(history.select(*keys).distinct())
    rankings = materialize(_rank_products(history, purchases))
    candidates = (
        _generate_candidates(
            _compute_affinities(purchases, rankings, n), rankings, page_places
        )
        .groupBy(*keys)
        .agg(F.max("score").alias("score"))
        .join(purchases, keys, "left_anti")
    )
    top_products = top_per_group(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], n
    )
    return top_products.select("customer_id", "position", "product_id")
