"""Expressions to flag returned orders and classify return rates by severity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of orders for a product's return rate to be meaningful.
MIN_RATED_ORDERS = 2

# Return rate thresholds (percent, exclusive) for the high and medium severity bands.
HIGH_RATE = 20
MEDIUM_RATE = 10


def is_returned() -> Column:
    """Return 1 if ``returned`` is exactly ``Yes``, and 0 for any other value, including null."""
    return F.when(F.col("returned") == "Yes", 1).otherwise(0)


def severity_band(
    rate: Column, high: float = HIGH_RATE, medium: float = MEDIUM_RATE
) -> Column:
    """Classify a rate as ``high``, ``medium`` or ``low``; boundary values get the lower band."""
    return F.when(rate > high, "high").when(rate > medium, "medium").otherwise("low")
