"""Row-level monetary amounts, computed exactly and rounded once, half away from zero.

An amount is null if any input is null or if it overflows its type.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ROW_AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_AMOUNT_TYPE = DecimalType(28, 2)

# Input columns for revenue; net revenue also needs ``shipping_cost``.
REVENUE_INPUTS = ("units", "unit_price", "discount")


def _list_amount(units: Column) -> Column:
    return units.cast("decimal(19,0)") * F.col("unit_price")


def _discounted_amount() -> Column:
    # Spark reduces the scale when a result's precision exceeds 38. The casts preserve all ten
    # decimal places and only null out values that would overflow a row amount anyway.
    units = F.col("units")
    discount = F.col("discount")
    billable_units = F.when(discount == 1, units * 0).otherwise(units)
    list_amount = _list_amount(billable_units).try_cast("decimal(29,4)")
    return (list_amount * (F.lit(Decimal(1)) - discount)).try_cast("decimal(28,10)")


def list_value() -> Column:
    """Return units times unit price."""
    return _list_amount(F.col("units")).try_cast(ROW_AMOUNT_TYPE)


def revenue() -> Column:
    """Return list value minus the discount. Returned orders retain their revenue."""
    return _discounted_amount().try_cast(ROW_AMOUNT_TYPE)


def net_revenue() -> Column:
    """Subtract the row's shipping cost from its unrounded revenue."""
    return (_discounted_amount() - F.col("shipping_cost")).try_cast(ROW_AMOUNT_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL_AMOUNT_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_AMOUNT_TYPE)


def in_thousands(total: str) -> Column:
    """Convert a total to thousands of rupees without rounding."""
    return (F.col(total) * Decimal("0.001")).try_cast("decimal(28,5)")
