"""Change feed latency, which indicates how long live metrics remain provisional."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.periods import epoch_seconds
from orderloom.operators.ordering import lower_quantiles
from orderloom.scratch import materialize

_QUANTILES = {"median_delay_s": Fraction(1, 2), "p99_delay_s": Fraction(99, 100)}


def feed_delays(changes: DataFrame) -> DataFrame:
    """Compute change and duplicate counts and exact delays in whole seconds, per arrival date."""
    seconds = epoch_seconds(F.col("received_at")) - epoch_seconds(F.col("changed_at"))
    delay = F.floor(seconds).cast("bigint").alias("delay")
    day = F.col("received_at").cast("date").alias("day")
    arrivals = materialize(
        changes.groupBy("change_id", day, delay).count().drop("change_id")
    )
    daily_stats = arrivals.groupBy("day").agg(
        F.count("*").alias("changes"),
        F.sum(F.col("count") - 1).alias("repeated_deliveries"),
        F.max("delay").alias("max_delay_s"),
    )
    return daily_stats.join(
        lower_quantiles(arrivals, ["day"], "delay", _QUANTILES), "day"
    ).select("day", "changes", "repeated_deliveries", *_QUANTILES, "max_delay_s")
