"""Daily revenue forecasts by region.

The forecast is the expected shop-wide order row count times the region's median revenue per
shop-wide row. Row counts have stable weekly and yearly seasonality, whereas revenue spikes with
bulk orders and mistyped prices; the median keeps those outliers out of the forecast.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import measures, money
from orderloom.scratch import materialize

# Period lengths in days, rounded to whole weeks so that weekdays align.
_MONTH, _QUARTER, _YEAR = 28, 91, 364


def forecast_daily_row_counts(
    counts_by_age: Mapping[int, int], horizon_days: int
) -> list[float]:
    """Forecast shop-wide daily row counts from past counts keyed by days before the cutoff.

    The weekly level is that of the same week last year, scaled by the last quarter's year-over-year
    growth. Without enough history, it falls back to the average of the last four weeks. The level
    is split across weekdays using their shares of the last year's rows.
    """

    def sum_counts(ages: range) -> int:
        return sum(counts_by_age.get(age, 0) for age in ages)

    history_days = max(counts_by_age, default=0) + 1
    prior_year_quarter_rows = sum_counts(range(_YEAR, _YEAR + _QUARTER))
    lookback_days = min(max(history_days // 7, 1) * 7, _YEAR)

    def estimate_weekly_level(step: int) -> float:
        if history_days < _YEAR + _QUARTER or not prior_year_quarter_rows:
            return sum_counts(range(_MONTH)) * 7 / max(min(history_days, _MONTH), 7)
        yoy_growth = sum_counts(range(_QUARTER)) / prior_year_quarter_rows
        return sum_counts(range(_YEAR - step - 3, _YEAR - step + 4)) * yoy_growth

    def estimate_weekday_share(step: int) -> float:
        return sum_counts(range(-step % 7, lookback_days, 7)) / max(
            sum_counts(range(lookback_days)), 1
        )

    return [
        estimate_weekly_level(step) * estimate_weekday_share(step)
        for step in range(1, horizon_days + 1)
    ]


def forecast_regional_revenue(
    enriched: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily regional revenue from data through ``cutoff``, alongside any actuals."""
    age = F.col("age")
    daily = materialize(
        enriched.dropna(subset=["region", "date"])
        .groupBy("region", F.datediff(F.lit(cutoff), "date").alias("age"))
        .agg(measures.rows(), measures.revenue())
    )
    history = daily.filter(age >= 0)
    # Safe to collect: there is only one row per calendar day.
    counts_by_age = dict(history.groupBy(age).agg(F.sum("n_rows")).collect())
    regions = history.select("region").distinct()

    def build_daily_series(start_age: int, row_counts: list[float]) -> DataFrame:
        spine = regions.select(
            "region", F.posexplode(F.lit(row_counts)).alias("age", "shop_rows")
        )
        sales = spine.withColumn("age", age + start_age).join(
            daily, ["region", "age"], "left"
        )
        return sales.withColumn("revenue", money.zero_if_null("revenue"))

    revenue_per_row = (
        build_daily_series(
            0, [counts_by_age.get(day, 0) for day in range(2 * _QUARTER)]
        )
        .groupBy("region")
        .agg(
            F.median(F.try_divide(F.col("revenue").cast("double"), "shop_rows")).alias(
                "per_row"
            )
        )
    )
    forecast = build_daily_series(
        -horizon_days, forecast_daily_row_counts(counts_by_age, horizon_days)[::-1]
    )
    return forecast.join(revenue_per_row, "region").select(
        "region",
        F.date_sub(F.lit(cutoff), age).alias("date"),
        F.col("revenue").alias("actual_revenue"),
        F.greatest(F.col("shop_rows") * F.col("per_row"), F.lit(0.0)).alias(
            "forecast_revenue"
        ),
    )
