"""Classifier that separates real outage messages from bills, adverts and chat with similar vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.keywords import contains_any
from fleetbell.functions.text import ascii_lower
from fleetbell.models import logistic
from fleetbell.operators.messages import deduplicate_messages
from fleetbell.operators.verdicts import score_flags
from fleetbell.sources.schemas import MESSAGE_KEY

_L2_PENALTY = 2.0


def train_classifier(labelled: DataFrame, models_dir: str) -> str:
    """Train an ``is_outage`` classifier on labelled message text and return the saved model's path."""
    return logistic.train(
        labelled.select(_tokenize(), F.col("is_outage").alias("label")),
        models_dir,
        _L2_PENALTY,
    )


def classify(
    messages: DataFrame, model_path: str, keywords: Sequence[str]
) -> DataFrame:
    """Return one row per message with its outage ``score`` and the ``predicted`` and ``has_keyword`` flags."""
    tokenized = deduplicate_messages(messages).select(
        *MESSAGE_KEY, contains_any("text", keywords).alias("has_keyword"), _tokenize()
    )
    scored = logistic.predict(tokenized, model_path, "score")
    return scored.withColumn("predicted", F.col("score") >= 0.5)


def evaluate_classifier(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall of the model and of keyword matching on scored messages that have a label."""
    labelled = scored.join(labels.filter("is_outage IN (0, 1)"), MESSAGE_KEY)
    return score_flags(
        labelled,
        {"model": F.col("predicted"), "keywords": F.col("has_keyword")},
        "method",
    )


def _tokenize() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(ascii_lower("text"), F.lit(r"\p{L}+"), 0)
    ).alias("tokens")
