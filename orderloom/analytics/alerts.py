"""Detect anomalies in daily order volume per region, such as outages or duplicate imports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures, ratios
from orderloom.scratch import materialize


def volume_alerts(
    orders: DataFrame, lookback_weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Return region-days with a row count above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the mean for the same weekday over the previous ``lookback_weeks`` weeks,
    including days with no orders. Low-volume regions are noisy, so ``gap_rows`` (row count minus
    baseline) is provided for filtering.
    """
    daily_counts = materialize(
        orders.dropna(subset=["region", "date"])
        .groupBy("region", "date")
        .agg(measures.rows())
    )
    max_date = daily_counts.agg(F.max("date")).scalar()
    date_spine = (
        daily_counts.groupBy("region")
        .agg(F.min("date").alias("first_day"))
        .withColumn("last_day", max_date)
        .select("region", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    )
    window = Window.partitionBy("region", F.weekday("date")).orderBy("date")
    # Scale both sides by the number of weeks to keep the comparison in integer arithmetic.
    actual = F.col("n_rows") * lookback_weeks
    baseline = F.col("earlier_rows")
    direction = F.when(actual > baseline * factor, "surge").when(
        actual * factor < baseline, "drop"
    )
    return (
        date_spine.join(daily_counts, ["region", "date"], "left")
        .fillna({"n_rows": 0})
        .withColumn(
            "earlier_rows",
            F.sum("n_rows").over(window.rowsBetween(-lookback_weeks, -1)),
        )
        .withColumn("week_no", F.row_number().over(window))
        .filter(F.col("week_no") > lookback_weeks)
        .select(
            "region",
            "date",
            "n_rows",
            ratios.safe_divide(baseline, F.lit(lookback_weeks)).alias("usual_rows"),
            direction.alias("direction"),
            ratios.safe_divide(actual - baseline, F.lit(lookback_weeks)).alias(
                "gap_rows"
            ),
        )
        .dropna(subset="direction")
    )
