"""Logistic regression on hashed bag-of-tokens features, shared by both classifiers."""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.storage import materialize

# Feature hashing handles unseen tokens and fixes the size of the model, which is sent to every task.
_NUM_FEATURES = 2**16
_MAX_ITERATIONS = 25


def train(examples: DataFrame, models_dir: str, l2_penalty: float) -> str:
    """Fit ``label`` (0 or 1) on the ``tokens`` array, save the model in a new directory, and return its path.

    ``l2_penalty`` is the precision of a Gaussian prior on each weight, so regularization weakens as data grows.
    Duplicate examples are aggregated into one weighted row. If either class is missing, the model predicts
    a constant score.
    """
    weighted = materialize(
        examples.groupBy("tokens", "label").agg(F.count("*").alias("weight"))
    )
    num_classes, total_weight = weighted.agg(
        F.size(F.collect_set("label")), F.sum("weight")
    ).first()
    if num_classes < 2:
        weighted = _build_base_rate_examples(weighted)
        total_weight = 1
    regression = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    path = f"{models_dir}/{uuid.uuid4().hex}"
    regression.fit(_hash_features(weighted, _NUM_FEATURES)).save(path)
    return path


def predict(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Replace ``tokens`` with ``output_col``, the saved model's probability of label 1."""
    model = LogisticRegressionModel.load(model_path)
    # Round because the last digits depend on task completion order during training.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    scored = model.transform(_hash_features(df, model.numFeatures))
    return scored.select(*df.columns, probability.alias(output_col)).drop("tokens")


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)


def _build_base_rate_examples(weighted: DataFrame) -> DataFrame:
    """Return the examples with empty tokens, plus one extra example per label (Laplace smoothing)."""
    prior = weighted.sparkSession.range(2).selectExpr(
        "int(id) AS label", "1L AS weight"
    )
    return (
        weighted.select("label", "weight")
        .union(prior)
        .withColumn("tokens", F.array().cast("array<string>"))
    )
