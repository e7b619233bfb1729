"""Exactly rounded ratios. All functions return null when the divisor is zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

RATE_TYPE = DecimalType(5, 2)
RATIO_TYPE = DecimalType(18, 2)


def safe_divide(
    dividend: Column, divisor: Column, result_type: DecimalType = RATIO_TYPE
) -> Column:
    """Divide integers or decimals, rounding half away from zero.

    Spark's division also rounds, and double rounding would turn 0.0049999996 into 0.01. To avoid
    this, the quotient is first truncated to one digit beyond the result scale, which preserves
    everything the final rounding depends on.
    """
    scale_factor = F.lit(Decimal(10 ** (result_type.scale + 1)))
    scaled = F.try_multiply(dividend, scale_factor)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return (truncated / scale_factor).try_cast(result_type)


def percentage(
    part: Column, whole: Column, result_type: DecimalType = RATIO_TYPE
) -> Column:
    """Compute ``part`` as a percentage of ``whole``; the result can be negative or above 100."""
    return safe_divide(part * Decimal(100), whole, result_type)


def rate(part: Column, whole: Column) -> Column:
    """Compute a percentage from 0 to 100, assuming ``part`` is between 0 and ``whole``."""
    return percentage(part, whole, RATE_TYPE)
