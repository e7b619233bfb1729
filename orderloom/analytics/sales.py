"""Revenue breakdowns, deductions and trends computed from enriched orders.

Time-series windows use one row per day or month, so the date range bounds their partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures, money, ratios
from orderloom.functions.money import TOTAL_AMOUNT_TYPE
from orderloom.functions.periods import month_label, month_start
from orderloom.operators.ordering import with_rank
from orderloom.schema import PRODUCT_KEYS
from orderloom.scratch import materialize

PRODUCT_HIERARCHY = ("category", "sub_category", "product_name")


def category_drilldown(enriched: DataFrame) -> DataFrame:
    """Roll up revenue over the product hierarchy, with share of parent and rank among siblings."""
    depth = F.col("depth")
    path_length = sum(1 - F.grouping(level) for level in PRODUCT_HIERARCHY).cast("int")
    nodes = materialize(
        enriched.rollup(*PRODUCT_HIERARCHY).agg(
            path_length.alias("depth"), measures.revenue()
        )
    )

    def path_prefix(length: Column) -> Column:
        return F.slice(F.array(*PRODUCT_HIERARCHY), 1, length)

    children = nodes.filter(depth > 0).withColumn("parent", path_prefix(depth - 1))
    parents = nodes.filter(depth < len(PRODUCT_HIERARCHY)).select(
        path_prefix(depth).alias("parent"), F.col("revenue").alias("parent_revenue")
    )
    share = ratios.percentage(F.col("revenue"), F.col("parent_revenue"))
    return (
        with_rank(children, ["parent"], "revenue", "sibling_rank")
        .join(parents, "parent")
        .select(
            depth,
            *PRODUCT_HIERARCHY,
            "revenue",
            share.alias("parent_share_pct"),
            "sibling_rank"
        )
    )


def monthly_growth(enriched: DataFrame) -> DataFrame:
    """Compute zero-filled monthly revenue per category, with YTD totals and MoM and YoY growth."""
    start, revenue = F.col("start"), F.col("revenue")
    sales = materialize(
        enriched.dropna(subset=["category", "date"])
        .groupBy("category", month_start("date").alias("start"))
        .agg(measures.revenue())
    )
    months = sales.agg(
        F.sequence(F.min(start), F.max(start), F.expr("interval 1 month"))
    )
    calendar = sales.select("category").distinct().withColumn("months", months.scalar())
    series = (
        calendar.select("category", F.explode("months").alias("start"))
        .join(sales, ["category", "start"], "left")
        .withColumn("revenue", money.zero_if_null(revenue))
    )

    def growth_pct(lag_months: int) -> Column:
        base = F.lag(revenue, lag_months).over(
            Window.partitionBy("category").orderBy(start)
        )
        return F.when(base > 0, ratios.percentage(revenue - base, base))

    year_to_date = F.sum(revenue).over(
        Window.partitionBy("category", F.year(start)).orderBy(start)
    )
    return series.select(
        "category",
        month_label(start).alias("month"),
        revenue,
        year_to_date.cast(TOTAL_AMOUNT_TYPE).alias("ytd_revenue"),
        growth_pct(1).alias("mom_pct"),
        growth_pct(12).alias("yoy_pct"),
    )


def daily_city_trend(enriched: DataFrame) -> DataFrame:
    """Compute revenue per city and order date, with rolling 7- and 28-calendar-day metrics."""
    window = Window.partitionBy("region", "city").orderBy(F.unix_date("date"))

    def rolling_sum(metric: str, days: int) -> Column:
        return F.sum(metric).over(window.rangeBetween(1 - days, 0))

    return_rate = ratios.rate(
        rolling_sum("total_returns", 28), rolling_sum("n_rows", 28)
    )
    return (
        enriched.dropna(subset="date")
        .groupBy("region", "city", "date")
        .agg(measures.revenue(), measures.total_returns(), measures.rows())
        .select(
            "region",
            "city",
            "date",
            "revenue",
            rolling_sum("revenue", 7).cast(TOTAL_AMOUNT_TYPE).alias("revenue_7d"),
            rolling_sum("revenue", 28).cast(TOTAL_AMOUNT_TYPE).alias("revenue_28d"),
            return_rate.alias("return_rate_28d_pct"),
        )
    )


def revenue_waterfall(enriched: DataFrame) -> DataFrame:
    """Compute the waterfall from list value to retained revenue per month and region.

    Rows with null units, price, discount or shipping cost are excluded so that the steps reconcile.
    """
    list_value = money.list_value()
    gross = F.col("revenue")
    net = F.col("net_revenue")
    retained = (
        F.col("list_value")
        - F.col("discounts")
        - F.col("shipping")
        - F.col("returned_revenue")
    )
    totals = (
        enriched.dropna(subset=["units", "unit_price", "discount", "shipping_cost"])
        .groupBy("month", "region")
        .agg(
            F.sum(list_value).alias("list_value"),
            F.sum(list_value - gross).cast(TOTAL_AMOUNT_TYPE).alias("discounts"),
            F.sum(gross - net).cast(TOTAL_AMOUNT_TYPE).alias("shipping"),
            money.zero_if_null(measures.returned_revenue()).alias("returned_revenue"),
            F.count_if(net < 0).alias("loss_rows"),
        )
    )
    return totals.select(
        *totals.columns[:-1],
        retained.cast(TOTAL_AMOUNT_TYPE).alias("kept_revenue"),
        "loss_rows"
    )


def discount_performance(enriched: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute order size, revenue and returns per category and discount bucket.

    Discounts that are null or outside [0, 1] are grouped in the null bucket.
    """
    discount = F.col("discount")
    bucket = F.when(
        discount.between(0, 1), F.floor(discount * 100 / step_pct) * step_pct
    )
    total_units = F.sum(F.col("units").cast("decimal(19,0)"))
    return enriched.groupBy(
        "category", bucket.cast("int").alias("discount_from_pct")
    ).agg(
        measures.orders(),
        ratios.safe_divide(total_units, F.count("units")).alias("avg_units"),
        measures.revenue(),
        measures.return_rate(),
    )


def revenue_bridge(enriched: DataFrame) -> DataFrame:
    """Attribute each category's yearly revenue change to volume, price, new and lost products."""
    year = F.col("year")
    sales = materialize(
        enriched.dropna(subset=["date", "revenue"])
        .filter(F.col("units") > 0)
        .groupBy(*PRODUCT_KEYS, F.year("date").alias("year"))
        .agg(
            F.sum(F.col("units").cast("decimal(19,0)")).alias("units"),
            measures.revenue(),
        )
    )
    first_year, last_year = sales.agg(F.min(year), F.max(year)).first()

    # Each year's sales are used twice: as the current period and as the next year's baseline.
    def lagged_metric(name: str, years_back: int) -> Column:
        return F.max(F.when(F.col("years_back") == years_back, F.col(name)))

    units = lagged_metric("units", 0)
    revenue = lagged_metric("revenue", 0)
    base_units = lagged_metric("units", 1)
    base_revenue = lagged_metric("revenue", 1)
    volume = ratios.safe_divide(
        (units - base_units) * base_revenue, base_units, TOTAL_AMOUNT_TYPE
    )
    effects = {
        "volume_effect": volume,
        "price_effect": revenue - base_revenue - volume,
        "new_effect": F.when(base_units.isNull(), revenue),
        "lost_effect": F.when(units.isNull(), -base_revenue),
        "revenue_change": money.zero_if_null(revenue)
        - money.zero_if_null(base_revenue),
    }
    return (
        sales.withColumn("years_back", F.explode(F.lit([0, 1])))
        .withColumn("year", year + F.col("years_back"))
        .filter((year > first_year) & (year <= last_year))
        .groupBy(*PRODUCT_KEYS, year)
        .agg(*[effect.alias(name) for name, effect in effects.items()])
        .groupBy("category", year)
        .agg(*[money.zero_if_null(F.sum(name)).alias(name) for name in effects])
    )
