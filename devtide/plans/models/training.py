"""Shared model training utilities: the holdout split and logistic regression scoring."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_ONE_IN = 5
SEED = 7

_MAX_ITERATIONS = 1000


def held_out(id_: Column) -> Column:
    """Return whether a row is in the holdout set, which is excluded from training and used for evaluation."""
    return (id_ % HOLDOUT_ONE_IN == 0).alias("held_out")


def with_probability(df: DataFrame, label: str, regularization: float) -> DataFrame:
    """Add `score`, the probability that the boolean `label` is true, to rows that have `features` and `held_out`.

    The model is trained on labelled rows outside the holdout set. If either class is missing from those rows, no
    classifier can be fitted, and every row is scored with the smoothed positive rate of the training set.
    """
    training = df.filter(~F.col("held_out")).dropna(subset=label)
    positives, total = training.agg(F.count_if(label), F.count("*")).first()
    if positives in (0, total):
        return df.withColumn("score", F.lit((positives + 1) / (total + 2)))
    estimator = LogisticRegression(
        regParam=regularization,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(
        training.select("features", F.col(label).cast("double").alias("label"))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The model of {label} has not converged after {_MAX_ITERATIONS} steps."
        )
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )
