"""Empirical Bayes return rates, so that low-volume products do not dominate the watchlist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import measures
from orderloom.functions.likelihood import beta_binomial_log_pmf
from orderloom.operators.joins import join_null_safe
from orderloom.schema import PRODUCT_KEYS
from orderloom.scratch import materialize

# Candidate weights for the category prior, as pseudo-counts of rows.
PRIOR_WEIGHTS = [2**power for power in range(11)]

# Log-likelihoods within this tolerance are tied, and the smaller prior weight is chosen.
FIT_TOLERANCE = 0.001


def _fit_priors(products: DataFrame) -> DataFrame:
    """Estimate each category's return ``rate`` and maximum-likelihood ``prior_weight``."""
    rate = F.col("rate")
    weight = F.col("weight")
    count = F.col("count")
    log_likelihood = F.col("fit")
    n_returns = F.col("total_returns")
    n_rows = F.col("n_rows")
    category_rate = (F.sum(n_returns) / F.sum(n_rows)).alias("rate")
    rates = materialize(products.groupBy("category").agg(category_rate))
    log_pmf = beta_binomial_log_pmf(
        n_returns, n_rows, weight * rate, weight * (1 - rate)
    )
    max_log_likelihood = F.max(log_likelihood).over(Window.partitionBy("category"))
    return (
        join_null_safe(
            products.groupBy("category", n_rows, n_returns).count(), rates, ["category"]
        )
        .withColumn("weight", F.explode(F.lit(PRIOR_WEIGHTS)))
        .withColumn(
            "fit", F.when((rate > 0) & (rate < 1), count * log_pmf).otherwise(0.0)
        )
        .groupBy("category", rate, weight)
        .agg(F.sum(log_likelihood).alias("fit"))
        .withColumn("fits", log_likelihood >= max_log_likelihood - FIT_TOLERANCE)
        .filter("fits")
        .groupBy("category", rate)
        .agg(F.min(weight).alias("prior_weight"))
    )


def smoothed_return_rates(enriched: DataFrame) -> DataFrame:
    """Shrink each product's return rate towards its category's rate using a fitted prior weight."""
    products = materialize(
        enriched.groupBy(*PRODUCT_KEYS).agg(measures.rows(), measures.total_returns())
    )
    weight = F.col("prior_weight")
    smoothed = (
        100
        * (F.col("total_returns") + weight * F.col("rate"))
        / (F.col("n_rows") + weight)
    )
    return join_null_safe(
        products, materialize(_fit_priors(products)), ["category"]
    ).select(*products.columns, weight, smoothed.alias("smoothed_rate_pct"))
