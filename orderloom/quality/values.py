"""Value validation and price outlier detection for typed orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.operators.ordering import lower_median
from orderloom.quality.keys import find_duplicate_order_ids
from orderloom.schema import ORDER_COLUMNS
from orderloom.scratch import materialize
from orderloom.sinks.tables import replace_table

# A price above or below the product median by more than this factor is treated as a data entry error.
OUTLIER_FACTOR = 5


def _validation_rules() -> dict[str, Column]:
    return {
        "order_id": F.col("order_id").isNotNull(),
        "date": F.col("date").isNotNull(),
        "units": F.col("units") > 0,
        "unit_price": F.col("unit_price") > 0,
        "discount": F.col("discount").between(0, 1),
        "shipping_cost": F.col("shipping_cost") >= 0,
        "returned": F.col("returned").isin("Yes", "No"),
    }


def failed_checks() -> Column:
    """Return the comma-separated names of columns that fail validation. Nulls always fail."""
    failures = [
        F.when(~is_valid.eqNullSafe(True), name)
        for name, is_valid in _validation_rules().items()
    ]
    return F.concat_ws(",", *failures)


def split_by_validity(
    orders: DataFrame, valid_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to the valid table and quarantine the rest with their ``failed_checks``."""
    invalid_orders = orders.withColumn("failed_checks", failed_checks()).filter(
        "failed_checks != ''"
    )
    return (
        replace_table(orders.filter(failed_checks() == ""), valid_path),
        replace_table(invalid_orders, quarantine_path),
    )


def _has_price() -> Column:
    return F.col("product_id").isNotNull() & (F.col("unit_price") > 0)


def _median_prices(orders: DataFrame) -> DataFrame:
    priced_orders = orders.filter(_has_price())
    return materialize(
        lower_median(priced_orders, ["product_id"], "unit_price", "median_price")
    )


def _outlier_direction(factor: int) -> Column:
    price = F.col("unit_price")
    median = F.col("median_price")
    return F.when(price > median * factor, "high").when(price * factor < median, "low")


def find_price_outliers(orders: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below their product's median price."""
    return (
        orders.filter(_has_price())
        .join(_median_prices(orders), "product_id")
        .select("order_id", "date", "product_id", "unit_price", "median_price")
        .withColumn("direction", _outlier_direction(factor))
        .dropna(subset="direction")
    )


def summarize_suspect_revenue(
    enriched: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Break down monthly reported revenue into invalid, mispriced, duplicate and valid amounts.

    Each row counts only under its first matching issue: failed validation, a price outlier, or
    being a second or later copy of an otherwise valid row.
    """
    revenue = F.col("revenue")
    medians = _median_prices(enriched)
    is_mispriced = _outlier_direction(factor).isNotNull()
    issue_type = F.when(failed_checks() != "", "invalid").when(
        is_mispriced, "mispriced"
    )

    def flag_issues(df: DataFrame) -> DataFrame:
        return df.join(medians, "product_id", "left").withColumn("flaw", issue_type)

    duplicate_ids = materialize(find_duplicate_order_ids(enriched))
    duplicate_candidates = materialize(
        enriched.join(duplicate_ids, "order_id", "left_semi")
    )
    duplicate_revenue = (
        flag_issues(
            duplicate_candidates.groupBy(*ORDER_COLUMNS, "month", revenue).count()
        )
        .filter(F.col("flaw").isNull())
        .select("month", ((F.col("count") - 1) * revenue).alias("surplus"))
    )
    amounts = {
        "reported_revenue": F.sum(revenue),
        "invalid_revenue": F.sum(F.when(F.col("flaw") == "invalid", revenue)),
        "mispriced_revenue": F.sum(F.when(F.col("flaw") == "mispriced", revenue)),
        "repeated_revenue": F.sum("surplus"),
    }
    reported_revenue, *suspect_amounts = map(F.col, amounts)
    return (
        flag_issues(enriched)
        .unionByName(duplicate_revenue, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *[
                money.zero_if_null(amount).alias(name)
                for name, amount in amounts.items()
            ]
        )
        .withColumn(
            "sound_revenue", money.zero_if_null(reported_revenue - sum(suspect_amounts))
        )
    )
