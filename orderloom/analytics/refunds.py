"""Refunds derived from the returns log. These are not deducted from reported revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.periods import month_label
from orderloom.functions.text import upper_key
from orderloom.operators.ordering import sliced_window
from orderloom.scratch import materialize, scratch_scope
from orderloom.sinks.tables import replace_table

_UNIT_COUNT_TYPE = "decimal(19,0)"


def _get_refundable_sales(orders: DataFrame) -> DataFrame:
    """Select one refundable ``sale`` per normalized id, by lowest revenue, units, then date."""
    sale = F.struct("revenue", "units", F.col("date").isNull().alias("undated"), "date")
    return (
        orders.withColumns(
            {"order_key": upper_key("order_id"), "revenue": money.revenue()}
        )
        .filter(
            (F.col("order_key") != "") & (F.col("units") > 0) & (F.col("revenue") >= 0)
        )
        .groupBy("order_key")
        .agg(F.min(sale).alias("sale"))
    )


def _prorated_refund_paise(returned_units: Column) -> Column:
    """Prorate the sale's revenue for ``returned_units``, in paise, rounding half up."""
    paise = (F.col("sale.revenue") * 100).cast("decimal(18,0)")
    units = F.col("sale.units")
    numerator = paise * returned_units.cast(_UNIT_COUNT_TYPE) * 2 + units
    return F.call_function("div", numerator, units.cast(_UNIT_COUNT_TYPE) * 2)


def _compute_incremental_refunds(entries: DataFrame) -> DataFrame:
    """Compute the units and amount that each entry adds to its order's cumulative refund.

    Rounding the running total instead of each refund ensures a full return sums to the revenue.
    """
    requested = F.col("units_returned").cast(_UNIT_COUNT_TYPE)
    units = F.col("sale.units")
    claims = entries.select(
        "entry_id", "order_key", "logged_at", "units_returned", "sale"
    )
    cumulative_claims = sliced_window(
        claims, ["order_key"], ["logged_at", "entry_id"], running={"claimed": requested}
    )
    after = F.least("claimed", units)
    before = F.least(F.col("claimed") - requested, units)
    paise = (_prorated_refund_paise(after) - _prorated_refund_paise(before)).cast(
        _UNIT_COUNT_TYPE
    )
    return cumulative_claims.select(
        "entry_id",
        F.col("order_key").alias("order_id"),
        month_label("sale.date").alias("order_month"),
        month_label(F.col("logged_at").cast("date")).alias("refund_month"),
        (after - before).cast("long").alias("units_refunded"),
        (paise / 100).cast(money.ROW_AMOUNT_TYPE).alias("refund"),
    )


def book_refunds(
    orders: DataFrame, returns_log: DataFrame, ledger_path: str, unbooked_path: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the refund ledger and the table of rejected entries, and return both.

    Each entry is booked in the month of the return, at its order's revenue per unit. An order's
    entries are processed chronologically until all units are refunded; later entries refund 0.
    Id matching ignores case and surrounding spaces. Rejected entries have a ``problem`` code:
    ``no_refundable_order``, ``no_units`` or ``no_time``.
    """
    rejection_reason = (
        F.when(F.col("sale").isNull(), "no_refundable_order")
        .when(F.zeroifnull("units_returned") <= 0, "no_units")
        .when(F.col("logged_at").isNull(), "no_time")
    )
    with scratch_scope(orders.sparkSession):
        entries = materialize(
            returns_log.withColumn("order_key", upper_key("order_id"))
            .join(materialize(_get_refundable_sales(orders)), "order_key", "left")
            .withColumn("problem", rejection_reason)
        )
        unbooked = entries.dropna(subset="problem").select(
            *returns_log.columns, "problem"
        )
        ledger = _compute_incremental_refunds(entries.filter(F.col("problem").isNull()))
        return replace_table(ledger, ledger_path), replace_table(
            unbooked, unbooked_path
        )
