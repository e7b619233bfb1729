"""Locale-independent number formatting for display. Null inputs produce null labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain(count: str) -> Column:
    """Format without separators, e.g. ``12345``."""
    return F.col(count).cast("string")


def grouped(number: str) -> Column:
    """Format with thousands separators, e.g. ``12,345``, rounding half to even."""
    return F.format_number(number, 0)


def rupees(amount: str) -> Column:
    """Format as whole rupees, e.g. ``₹12,345``."""
    return F.concat(F.lit("₹"), grouped(amount))


def percent(two_place_value: str) -> Column:
    """Format as ``25.0%``, ``6.4%`` or ``33.33%``, omitting the second decimal if it is zero."""
    return F.concat(F.regexp_replace(plain(two_place_value), "0$", ""), F.lit("%"))
