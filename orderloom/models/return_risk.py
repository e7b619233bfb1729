"""Predict the probability that an order is returned.

The model is a logistic regression on the order's discount and the target encodings (smoothed
log-odds of a return) of its product, customer, category, segment and region. Training uses
out-of-fold encodings to prevent target leakage.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import map_concurrently
from orderloom.models.logistic import fit_logistic, predict_probability
from orderloom.operators.joins import MAX_BROADCAST_BYTES, join_lookup
from orderloom.sinks.tables import replace_table

TARGET_ENCODED_COLUMNS = (
    "category",
    "customer_segment",
    "region",
    "product_id",
    "customer_id",
)

NUM_FOLDS = 5

# Smoothing strength: at this many rows, a value's own rate and the global rate have equal weight.
PRIOR_ROWS = 20


def _assign_fold() -> Column:
    """Assign folds by date so that duplicate rows fall in the same fold."""
    return F.pmod(F.unix_date("date"), F.lit(NUM_FOLDS))


def _fit_target_encoding(
    enriched: DataFrame, column: str, global_rate: float
) -> DataFrame:
    """Encode each value of ``column`` as its smoothed log-odds relative to the global log-odds.

    Each value gets an array with one out-of-fold encoding per fold, then the full-data encoding.
    """

    def compute_log_odds(is_included: Column) -> Column:
        positives = F.count_if(is_included & (F.col("is_returned") == 1)) / global_rate
        negatives = F.count_if(is_included & (F.col("is_returned") == 0)) / (
            1 - global_rate
        )
        return F.log((positives + PRIOR_ROWS) / (negatives + PRIOR_ROWS))

    encodings = F.array(
        *[compute_log_odds(_assign_fold() != fold) for fold in range(NUM_FOLDS + 1)]
    )
    return (
        enriched.dropna(subset=column)
        .groupBy(column)
        .agg(encodings.alias(f"{column}_record"))
    )


def _with_target_encodings(
    orders: DataFrame, model_path: str, fold: Column
) -> DataFrame:
    """Add the saved encodings at index ``fold``, joining on IDs first while rows are narrow."""
    for column in reversed(TARGET_ENCODED_COLUMNS):
        encodings = orders.sparkSession.read.parquet(
            f"{model_path}/track_records/{column}"
        )
        orders = join_lookup(
            orders,
            encodings,
            column,
            MAX_BROADCAST_BYTES // len(TARGET_ENCODED_COLUMNS),
        )
        orders = orders.withColumn(f"{column}_record", F.get(f"{column}_record", fold))
    return orders


def _features() -> list[Column]:
    scaled_discount = F.when(
        F.col("discount").between(0, 1), F.col("discount").cast("double") * 10
    )
    features = [
        scaled_discount,
        *[F.col(f"{column}_record") for column in TARGET_ENCODED_COLUMNS],
    ]
    return [F.zeroifnull(feature) for feature in features]


def train_return_risk(enriched: DataFrame, model_path: str) -> None:
    """Train on dated orders with known outcomes and save the model under ``model_path``."""
    history = enriched.dropna(subset="date")
    n_returns, n_rows = history.agg(
        F.zeroifnull(F.sum("is_returned")), F.count("*")
    ).first()
    global_rate = (n_returns + 1) / (n_rows + 2)

    def save_target_encoding(column: str) -> None:
        encodings = _fit_target_encoding(history, column, global_rate)
        replace_table(encodings, f"{model_path}/track_records/{column}")

    map_concurrently(history.sparkSession, save_target_encoding, TARGET_ENCODED_COLUMNS)
    examples = _with_target_encodings(history, model_path, _assign_fold())
    model = fit_logistic(examples, _features(), "is_returned")
    model.write().overwrite().save(f"{model_path}/regression")


def score_return_risk(orders: DataFrame, model_path: str) -> DataFrame:
    """Add ``return_probability`` using a saved model.

    Null or unseen categorical values fall back to the global average.
    """
    model = LogisticRegressionModel.load(f"{model_path}/regression")
    probability = predict_probability(model, _features()).alias("return_probability")
    return _with_target_encodings(orders, model_path, F.lit(NUM_FOLDS)).select(
        *orders.columns, probability
    )
