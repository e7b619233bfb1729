"""Standardize labels that differ only in case or surrounding spaces so reports group them together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.text import lower_key
from orderloom.scratch import materialize

LABEL_COLUMNS = ("customer_segment", "category", "region", "city")


def build_spelling_map(
    orders: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Map each label to its most frequent variant, breaking ties by the smallest value."""
    group_keys = ["column_name", "variant_key"]
    variant_counts = materialize(
        orders.unpivot([], list(columns), "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(measures.rows())
        .withColumn("variant_key", lower_key("raw_value"))
    )
    standard_values = variant_counts.groupBy(*group_keys).agg(
        F.min_by("raw_value", F.struct(-F.col("n_rows"), "raw_value")).alias(
            "standard_value"
        )
    )
    mapping = variant_counts.join(standard_values, group_keys)
    return materialize(
        mapping.select("column_name", "raw_value", "standard_value", "n_rows")
    )


def standardize_spellings(
    orders: DataFrame, spelling_map: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Apply ``spelling_map`` to the orders, leaving nulls and unmapped labels unchanged."""
    corrections = spelling_map.filter(F.col("raw_value") != F.col("standard_value"))
    standardized = orders
    for column in columns:
        column_corrections = corrections.filter(F.col("column_name") == column).select(
            F.col("raw_value").alias(column), "standard_value"
        )
        standardized = (
            standardized.join(column_corrections, column, "left")
            .withColumn(column, F.coalesce("standard_value", column))
            .drop("standard_value")
        )
    return standardized.select(*orders.columns)
