"""Calendar period expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_start(date: Column | str) -> Column:
    """Truncate a date to its month; cheaper to group by than a label, and supports arithmetic."""
    return F.trunc(date, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, unaffected by daylight saving time."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def epoch_seconds(ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, unaffected by daylight saving time."""
    return (ts - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(20,6)")
