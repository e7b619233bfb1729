"""Impute missing labels so that reports do not group the affected revenue under null."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.schema import ORDER_COLUMNS
from orderloom.scratch import materialize

_PRODUCT_LABELS = ("product_name", "category", "sub_category")
FILLABLE_COLUMNS = ("customer_segment", *_PRODUCT_LABELS, "region")


def _suggested_column_name(label: str) -> str:
    return f"suggested_{label}"


def _get_most_frequent_values(
    orders: DataFrame, key: str, labels: Sequence[str]
) -> DataFrame:
    """Return the mode of each label column per ``key``, breaking ties by the smallest value."""

    def get_mode(label: str) -> Column:
        sort_key = F.when(F.col("label") == label, F.struct(-F.col("n_rows"), "value"))
        return F.min(sort_key)["value"].alias(_suggested_column_name(label))

    return (
        orders.groupBy(key, *labels)
        .count()
        .unpivot([key, "count"], list(labels), "label", "value")
        .dropna()
        .groupBy(key, "label", "value")
        .agg(F.sum("count").alias("n_rows"))
        .groupBy(key)
        .agg(*map(get_mode, labels))
    )


def _resolve_product_labels(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    label_modes = _get_most_frequent_values(orders, "product_id", _PRODUCT_LABELS)
    resolved_labels = [
        F.coalesce(c, _suggested_column_name(c)).alias(_suggested_column_name(c))
        for c in _PRODUCT_LABELS
    ]
    return catalog.join(label_modes, "product_id", "full").select(
        "product_id", *resolved_labels
    )


def _forward_fill_segments(orders: DataFrame) -> DataFrame:
    """For each customer and date with a null segment, return the latest segment as of that date."""
    segment = F.col("customer_segment")
    # With one row per customer and day, the date range bounds the size of each window partition.
    customer_window = Window.partitionBy("customer_id").orderBy("date")
    return (
        orders.dropna(subset=["customer_id", "date"])
        .groupBy("customer_id", "date")
        .agg(
            F.min(segment).alias("known"), F.bool_or(segment.isNull()).alias("has_gap")
        )
        .withColumn(
            _suggested_column_name("customer_segment"),
            F.last("known", True).over(customer_window),
        )
        .filter("has_gap")
        .drop("known", "has_gap")
    )


def fill_gaps(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all orders, imputing null labels where possible and listing them in ``filled_columns``.

    Product labels come from the catalog, falling back to the product's most frequent value. Region
    is the city's most frequent value. Segment is the customer's latest on or before the order date.
    Imputed values are never used to impute others. Only rows with a null label are joined.
    """
    product_lookup, region_lookup, segment_lookup = run_concurrently(
        orders.sparkSession,
        lambda: materialize(_resolve_product_labels(orders, catalog)),
        lambda: materialize(_get_most_frequent_values(orders, "city", ["region"])),
        lambda: materialize(_forward_fill_segments(orders)),
    )
    has_null_label = reduce(or_, [F.col(label).isNull() for label in FILLABLE_COLUMNS])
    filled_columns = [
        F.when(F.col(c).isNull() & F.col(_suggested_column_name(c)).isNotNull(), c)
        for c in FILLABLE_COLUMNS
    ]
    imputed_orders = (
        orders.filter(has_null_label)
        .join(product_lookup, "product_id", "left")
        .join(region_lookup, "city", "left")
        .join(segment_lookup, ["customer_id", "date"], "left")
        .withColumn("filled_columns", F.concat_ws(",", *filled_columns))
        .withColumns(
            {
                label: F.coalesce(label, _suggested_column_name(label))
                for label in FILLABLE_COLUMNS
            }
        )
    )
    complete_orders = orders.filter(~has_null_label).select(
        *ORDER_COLUMNS, F.lit("").alias("filled_columns")
    )
    return complete_orders.union(imputed_orders.select(*complete_orders.columns))
