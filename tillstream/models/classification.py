"""Shared binary classification helpers for train/test splitting, fitting, scoring and evaluation."""

from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.sources.workspace import cached


def assign_fold(key: str) -> Column:
    """Assign an id to one of five folds, 0 to 4. The assignment is deterministic, so splits are reproducible."""
    return F.pmod(key, F.lit(5))


def is_held_out(key: str) -> Column:
    """Return whether the id is in the fold reserved for evaluating the final model."""
    return assign_fold(key) == 0


def logistic_regression(regularization: float = 0.001) -> Estimator:
    """Create the default classifier. Iteratively reweighted least squares fits it in a few passes over the data."""
    return GeneralizedLinearRegression(
        family="binomial",
        regParam=regularization,
        tol=0.01,
        predictionCol="probability",
    )


def fit(
    examples: DataFrame,
    features: Mapping[str, str],
    classifier: Estimator | None = None,
) -> PipelineModel:
    """Fit a pipeline that predicts ``label`` from named SQL expressions, which are saved as part of the model.

    ``examples`` must contain only numeric columns. One all-zero example per label is added as a weak
    prior, so fitting succeeds even if the data does not contain both classes.
    """
    expressions = ", ".join(
        f"CAST({sql} AS DOUBLE) AS feature_{name}" for name, sql in features.items()
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {expressions} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"feature_{name}" for name in features], outputCol="features"
        ),
    ]
    zeros = (F.lit(0).alias(name) for name in examples.columns if name != "label")
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").alias("label"), *zeros
    )
    prepared = PipelineModel(feature_stages).transform(examples.unionByName(prior))
    with cached(prepared.select("features", "label")) as vectors:
        return PipelineModel(
            [*feature_stages, (classifier or logistic_regression()).fit(vectors)]
        )


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``probability``, the predicted probability of label 1."""
    scored = model.transform(df)
    is_vector = isinstance(scored.schema["probability"].dataType, VectorUDT)
    probability = (
        vector_to_array("probability")[1] if is_vector else F.col("probability")
    )
    return scored.select(*df.columns, probability.alias("probability"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the exact ROC AUC of ``probability`` against ``label``, or None if either class is missing."""
    with cached(scored.groupBy("probability", "label").count()) as counts:
        if counts.select("label").distinct().count() < 2:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", weightCol="count", numBins=0
        )
        return evaluator.evaluate(counts)
