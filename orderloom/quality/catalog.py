"""Validate the product columns of the orders against the product catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures

_PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")


def catalog_conformance(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's status (``listed``, ``unlisted`` or ``unsold``) and mismatch counts.

    Orders are pre-aggregated by product ID and attributes, so best sellers do not skew the join.
    """
    order_counts = orders.groupBy("product_id", *_PRODUCT_ATTRIBUTES).agg(
        measures.rows()
    )
    catalog_entries = catalog.select(
        "product_id", F.struct(*_PRODUCT_ATTRIBUTES).alias("entry")
    )
    n_rows, entry = F.col("n_rows"), F.col("entry")

    def is_mismatch(column: str) -> Column:
        return ~F.col(column).eqNullSafe(entry[column])

    def count_listed_rows(condition: Column) -> Column:
        return F.sum(F.when(entry.isNotNull(), condition.cast("int") * n_rows))

    status = (
        F.when(entry.isNull(), "unlisted")
        .when(n_rows.isNull(), "unsold")
        .otherwise("listed")
    )
    return (
        order_counts.join(catalog_entries, "product_id", "full")
        .groupBy("product_id", status.alias("status"))
        .agg(
            F.zeroifnull(F.sum(n_rows)).alias("order_rows"),
            count_listed_rows(is_mismatch("product_name")).alias("name_mismatches"),
            count_listed_rows(
                is_mismatch("category") | is_mismatch("sub_category")
            ).alias("category_mismatches"),
        )
    )
