"""Product demand estimates and their sensitivity to discounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.periods import month_start, calendar_months_between

# A fitted value closer to 0 than this is floating-point noise.
_EPSILON = 1e-9


def smoothed_demand(orders: DataFrame, smoothing: float = 0.3) -> DataFrame:
    """Return each product's exponentially smoothed monthly units as of the shop's latest month.

    The recurrence unrolls to a weighted sum in which months without sales contribute zero, so it
    can be computed as a single aggregate without filling in the missing months.
    """
    sales = orders.dropna(subset=["product_id", "date"]).filter(F.col("units") > 0)
    (max_date,) = sales.agg(F.max("date")).first()
    age, units = F.col("age"), F.col("units")
    is_first_month = age == F.max(age).over(Window.partitionBy("product_id"))
    weight = F.when(is_first_month, 1.0).otherwise(smoothing) * F.pow(
        F.lit(1 - smoothing), age
    )

    n_months = F.max(age) + 1
    min_units = F.when(F.count("*") == n_months, F.min(units)).otherwise(0)
    # Clamp to the observed range so that rounding error cannot shift a constant series.
    level = F.least(F.greatest(F.sum(units * F.col("weight")), min_units), F.max(units))
    return (
        sales.groupBy("product_id", month_start("date").alias("start"))
        .agg(F.try_sum(units).alias("units"))
        .withColumn(
            "age", calendar_months_between("start", F.lit(max_date).cast("date"))
        )
        .withColumn("weight", weight)
        .groupBy("product_id")
        .agg(
            n_months.alias("months"),
            F.zeroifnull(F.max(F.when(age == 0, units))).alias("last_units"),
            level.alias("demand_level"),
        )
    )


def discount_response(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of units on discount for each category and segment.

    The estimates are null for groups with fewer than two distinct discounts.
    """
    units = F.col("units")
    discount = F.col("discount")

    def clean_estimate(value: Column) -> Column:
        denoised = F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
        return F.when(F.min(discount) < F.max(discount), denoised)

    r_squared = F.when(F.min(units) < F.max(units), F.regr_r2(units, discount))
    return (
        orders.filter((units > 0) & discount.between(0, 1))
        .groupBy("category", "customer_segment")
        .agg(
            measures.rows(),
            clean_estimate(F.regr_intercept(units, discount)).alias("intercept"),
            clean_estimate(F.regr_slope(units, discount)).alias("slope"),
            clean_estimate(r_squared).alias("r_squared"),
        )
    )
