"""Logistic regression on numeric column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize

# Features are rounded to multiples of this for fitting; they should be on a logarithmic scale.
GRID_STEP = 0.05


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> LogisticRegressionModel:
    """Fit a logistic regression of the 0/1 ``label_col`` on non-null ``features``.

    All rows are used, but those with the same quantized features and label are aggregated into one
    weighted example. This bounds the data scanned per solver iteration as the input grows.
    """
    quantized = {
        f"x{i}": F.rint(feature / GRID_STEP) * GRID_STEP
        for i, feature in enumerate(features)
    }
    points = df.withColumns(quantized).select(
        *quantized, F.col(label_col).alias("label")
    )
    # Laplace smoothing: one all-zero example per class keeps the fit finite when the training
    # data is empty or contains only one class.
    prior = df.sparkSession.range(0, 2, 1, 1).select(
        *[F.lit(0.0) for _ in quantized], "id"
    )
    examples = materialize(points.union(prior).groupBy(*quantized, "label").count())
    vectors = VectorAssembler(
        inputCols=list(quantized), outputCol="features"
    ).transform(examples)
    return LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=50, tol=1e-5
    ).fit(vectors)


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the probability as a native expression that needs no vectors and supports codegen."""
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
