"""Compare consecutive export snapshots to find added, removed and changed orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.operators import totals
from orderloom.operators.enrich import enrich
from orderloom.schema import ORDER_COLUMNS

_COMPARED_COLUMNS = [column for column in ORDER_COLUMNS if column != "order_id"]


def _union_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    def tag_snapshot(orders: DataFrame, is_new: bool) -> DataFrame:
        return orders.select(*ORDER_COLUMNS, F.lit(is_new).alias("is_new"))

    return tag_snapshot(old, False).union(tag_snapshot(new, True))


def diff_orders(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return order IDs whose distinct rows differ between snapshots, ignoring null IDs.

    For orders with one distinct row per snapshot, ``changed_columns`` lists the differing columns.
    """
    in_old, in_new = F.col("in_old"), F.col("in_new")
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")

    def get_unmatched_row(in_other_snapshot: Column) -> Column:
        return F.max(F.when(~in_other_snapshot, F.struct(*_COMPARED_COLUMNS)))

    def flag_if_changed(column: str) -> Column:
        return F.when(
            ~F.col("dropped")[column].eqNullSafe(F.col("gained")[column]), column
        )

    distinct_rows = (
        _union_snapshots(old, new)
        .dropna(subset="order_id")
        .groupBy(*ORDER_COLUMNS)
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
    )
    comparison = distinct_rows.groupBy("order_id").agg(
        F.count_if(in_old).alias("old_rows"),
        F.count_if(in_new).alias("new_rows"),
        get_unmatched_row(in_new).alias("dropped"),
        get_unmatched_row(in_old).alias("gained"),
    )
    change_type = (
        F.when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .otherwise("changed")
    )
    is_one_to_one = (old_rows == 1) & (new_rows == 1)
    return comparison.dropna(how="all", subset=["dropped", "gained"]).select(
        "order_id",
        change_type.alias("change"),
        old_rows,
        new_rows,
        F.when(
            is_one_to_one, F.concat_ws(",", *map(flag_if_changed, _COMPARED_COLUMNS))
        ).alias("changed_columns"),
    )


def diff_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return months whose published order count, return count or revenue would change."""
    is_new = F.col("is_new")

    def compute_delta(metric: str) -> Column:
        return F.sum(F.when(is_new, F.col(metric)).otherwise(-F.col(metric)))

    def get_revenue(in_snapshot: Column) -> Column:
        return money.zero_if_null(F.max(F.when(in_snapshot, F.col("revenue"))))

    return (
        totals.aggregate_by(enrich(_union_snapshots(old, new)), ["month", "is_new"])
        .groupBy("month")
        .agg(
            compute_delta("orders").alias("orders_change"),
            compute_delta("total_returns").alias("returns_change"),
            get_revenue(~is_new).alias("old_revenue"),
            get_revenue(is_new).alias("new_revenue"),
        )
        .filter(
            "orders_change != 0 OR returns_change != 0 OR old_revenue != new_revenue"
        )
    )
