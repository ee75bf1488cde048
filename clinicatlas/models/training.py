"""Shared model utilities: train/test splitting by id, binary classification and model persistence."""

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas.sources.stored import VersionedFolder

# A logistic regression that predicts the probability of the positive class.
ProbabilityModel = GeneralizedLinearRegressionModel
# Round for reproducibility: further decimal places depend on task completion order.
PROBABILITY_DECIMALS = 6


def split_by_id(id_column: str, unlabelled_condition: str, test_every: int) -> Column:
    """Return ``unlabelled`` where the SQL condition holds, ``test`` for ids divisible by ``test_every``, else ``train``."""
    return F.expr(
        f"CASE WHEN {unlabelled_condition} THEN 'unlabelled' WHEN {id_column} % {test_every} = 0 THEN 'test' ELSE 'train' END"
    )


def fit_probability_model(
    examples: DataFrame, label_column: str, num_features: int
) -> ProbabilityModel:
    """Fit a logistic regression on the train split to predict the boolean ``label_column`` from ``evidence``.

    One all-zero example of length ``num_features`` is added per class as a prior. This keeps the model
    well defined and conservative when labels are scarce, all of one class, or absent.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {num_features})", "double(id)"
    )
    train = (
        examples.filter("split = 'train'")
        .selectExpr("evidence", f"double({label_column}) AS label")
        .union(prior)
    )
    # With so few features, iteratively reweighted least squares needs far fewer passes than a gradient method.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, maxIter=15, tol=0.01, predictionCol="score"
    )
    return estimator.fit(train.withColumn("features", array_to_vector("evidence")))


def with_score(model: ProbabilityModel, examples: DataFrame) -> DataFrame:
    """Replace ``evidence`` with ``score``, the predicted probability from 0 to 1."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("evidence"))
    )
    return scored.withColumn("score", F.round("score", PROBABILITY_DECIMALS)).drop(
        "evidence", "features"
    )


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a model as a new version, keeping earlier versions."""
    folder = VersionedFolder(spark, path)
    version = folder.next_version()
    model.write().save(folder.folder(version))
    folder.mark(version)


def load_model(spark: SparkSession, model_class: type[MLReadable], path: str) -> Model:
    """Load the latest model version from ``path``."""
    folder = VersionedFolder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There is no complete model at {path}.")
    return model_class.load(folder.folder(folder.versions()[-1]))
