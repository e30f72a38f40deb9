"""Logistic regression over numeric column expressions, shared by the supervised jobs."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial sums merge in nondeterministic order, so probabilities are rounded to remove floating-point noise.
_DECIMALS = 6


def is_held_out_schema(modulus: int) -> Column:
    """Check whether a row's schema is in the holdout set, which is excluded from training but scored for evaluation.

    The split is by schema because tables within a schema tend to be similar.
    """
    return F.col("schema_id") % modulus == 0


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean features into an array of doubles, replacing nulls with 0."""
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    ).alias("features")


def train(
    df: DataFrame, label: Column, n_features: int, regularization: float = 0.01
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``label`` from ``features``.

    One all-zero example per class, with weight 0.5, acts as a prior. This allows fitting even when
    the training data is empty or contains only one class.
    """
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), n_features), F.col("id").cast("double"), F.lit(0.5)
    )
    weighted_df = df.select(
        "features", label.cast("double").alias("label"), F.lit(1.0).alias("weight")
    ).union(prior_df)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=regularization,
        maxIter=50,
        tol=1e-4,
        family="binomial",
    )
    return estimator.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Score ``df``, replacing ``features`` with the predicted ``probability`` of the label.

    Only the weights are sent to the executors. A newly fitted model references its session, which is no longer
    serializable once any of its jobs has used observed metrics.
    """
    passthrough_cols = [name for name in df.columns if name != "features"]
    weights = model.coefficients.toArray().tolist()
    margin = (
        sum(F.col("features")[i] * weight for i, weight in enumerate(weights))
        + model.intercept
    )
    return df.select(
        *passthrough_cols,
        F.round(1 / (1 + F.exp(-margin)), _DECIMALS).alias("probability")
    )
