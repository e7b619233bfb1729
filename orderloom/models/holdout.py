"""Time-based train/test split that holds out the most recent days for model evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cutoff_date(orders: DataFrame, held_out_days: int) -> date:
    """Return the last date of the training period.

    If no order has a date, the cutoff is arbitrary and is counted back from today.
    """
    (max_date,) = orders.agg(F.max("date")).first()
    return (max_date or date.today()) - timedelta(days=held_out_days)
