"""Run the models on the tables in a data directory, predicting over a recent holdout period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics.customers import filter_attributable_orders
from orderloom.models import clusters, demand, repeat_purchase, return_rates
from orderloom.models.forecast import forecast_regional_revenue
from orderloom.models.holdout import cutoff_date
from orderloom.models.recommendations import recommend
from orderloom.models.return_risk import score_return_risk, train_return_risk
from orderloom.models.unusual_customers import rank_unusual_customers
from orderloom.scratch import output_path
from orderloom.sources import shop

HELD_OUT_DAYS = 90
FORECAST_DAYS = 28


def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the return risk model, then use it to score the last 90 days of orders.

    High-risk orders can be reviewed before they ship. Each row includes the actual outcome.
    """
    enriched = shop.enriched_orders(spark, data_dir)
    is_held_out = F.col("date") > cutoff_date(enriched, HELD_OUT_DAYS)
    model_path = output_path(spark, "return_risk_model")
    train_return_risk(enriched.filter(~is_held_out), model_path)
    return score_return_risk(enriched.filter(is_held_out), model_path).select(
        "order_id",
        "date",
        "customer_id",
        "product_id",
        "is_returned",
        "return_probability",
    )


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering in the last 90 days from earlier data.

    Customers with a declining probability can be contacted before they churn.
    """
    orders = filter_attributable_orders(shop.orders(spark, data_dir))
    cutoff = cutoff_date(orders, HELD_OUT_DAYS)
    return repeat_purchase.score_repeat_purchases(orders, cutoff, HELD_OUT_DAYS)


def regional_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per region for the last four weeks.

    This backtest indicates how reliable the forecast will be for future weeks.
    """
    enriched = shop.enriched_orders(spark, data_dir).dropna(subset="region")
    return forecast_regional_revenue(
        enriched, cutoff_date(enriched, FORECAST_DAYS), FORECAST_DAYS
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, based on orders before the last 90 days.

    The holdout period shows whether customers went on to buy the recommended products.
    """
    orders = filter_attributable_orders(shop.orders(spark, data_dir)).dropna(
        subset="product_id"
    )
    return recommend(orders.filter(F.col("date") <= cutoff_date(orders, HELD_OUT_DAYS)))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM).

    Unlike the predefined customer segments, these are derived from purchase behaviour.
    """
    return clusters.cluster_customers(shop.enriched_orders(spark, data_dir))


def smoothed_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate next month's stock needs from each product's smoothed monthly units.

    Recent months are weighted most heavily, and a month without sales counts as zero.
    """
    return demand.smoothed_demand(shop.orders(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how units per order change with the discount, by category and segment.

    A slope near zero means that discounting only reduces revenue.
    """
    return demand.discount_response(shop.orders(spark, data_dir))


def smoothed_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate, shrunk towards its category's rate.

    This prevents a small sample (1 return in 2 orders) from outranking a large one (100 in 400).
    """
    return return_rates.smoothed_return_rates(shop.enriched_orders(spark, data_dir))


def unusual_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by how far their returns and discounts exceed the baseline.

    Use the ranking to prioritize abuse reviews; a high rank is not proof of abuse.
    """
    enriched = shop.enriched_orders(spark, data_dir)
    return rank_unusual_customers(enriched, shop.returns_log(spark, data_dir))
