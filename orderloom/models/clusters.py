"""K-means clustering of customers by purchase behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.customers import compute_rfm_metrics
from orderloom.concurrency import map_concurrently

RFM_FEATURES = ("recency_days", "order_days", "revenue")


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``point``: RFM features, log-transformed to dampen outliers and then standardized."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_FEATURES
    ]
    stats = customers.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    return customers.withColumn("point", F.array(*scaled_features))


def cluster_customers(enriched: DataFrame, k: int = 5, n_init: int = 3) -> DataFrame:
    """Return each customer's RFM metrics and a ``cluster`` label from 0 to ``k - 1``.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is used. With at
    most ``k`` distinct feature vectors, training is skipped and each vector gets its own cluster.
    """
    customers = _with_scaled_features(compute_rfm_metrics(enriched))
    distinct_points = sorted(
        row.point for row in customers.select("point").distinct().take(k + 1)
    )
    if len(distinct_points) <= k:
        cluster_id = F.array_position(F.lit(distinct_points), F.col("point")) - 1
        return customers.withColumn("cluster", cluster_id.cast("int")).drop("point")
    points = customers.withColumn("features", array_to_vector("point")).drop("point")

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, initSteps=k, tol=0.01, predictionCol="cluster"
        ).fit(points)

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        return empty_clusters, model.summary.trainingCost

    best_model = min(
        map_concurrently(points.sparkSession, fit, range(n_init)), key=evaluate_model
    )
    return best_model.transform(points).drop("features")
