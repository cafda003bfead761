"""Model training and scoring jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import defaults
from fleetbell.functions.times import timestamp_literal
from fleetbell.models import outages, upgrades
from fleetbell.models.topics import assign_topics
from fleetbell.operators.digests import (
    extract_announced_changes,
    extract_applied_changes,
)
from fleetbell.operators.messages import (
    find_matches,
    filter_inbound,
    filter_non_empty_text,
)
from fleetbell.operators.verdicts import join_labels
from fleetbell.sources.tables import read_runs, read_table
from fleetbell.storage import materialize, create_scratch_dir


def outage_notice_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime = defaults.TRAINING_END,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
) -> DataFrame:
    """Train an outage classifier on labeled messages received before ``training_end`` and score later messages.

    Scoring uses the saved model. Its precision and recall on the holdout labels are stored with it,
    alongside those of the keyword baseline.
    """
    labels = read_table(spark, data_dir, "message_labels")
    messages = filter_non_empty_text(
        filter_inbound(read_table(spark, data_dir, "messages"))
    )
    in_training_period = F.col("received_at") < timestamp_literal(training_end)
    models_dir = f"{out_dir or create_scratch_dir(spark)}/outage_classifiers"
    model_path = outages.train_classifier(
        join_labels(messages.filter(in_training_period), labels), models_dir
    )
    predictions = materialize(
        outages.classify(messages.filter(~in_training_period), model_path, keywords)
    )
    outages.evaluate_classifier(predictions, labels).write.json(f"{model_path}/quality")
    return predictions.drop("has_keyword")


def upgrade_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime = defaults.TRAINING_END,
) -> DataFrame:
    """Train a model on upgrades started before ``training_end`` and predict the failure risk of later upgrades.

    Scoring uses the saved model. Its evaluation metrics on the holdout set are stored with it.
    """
    changes = extract_announced_changes(read_runs(spark, data_dir))
    stores = read_table(spark, data_dir, "stores")
    features = materialize(upgrades.build_upgrade_features(changes, stores))
    in_training_period = F.col("started_at") < timestamp_literal(training_end)
    models_dir = f"{out_dir or create_scratch_dir(spark)}/failure_models"
    model_path = upgrades.train_failure_model(
        features.filter(in_training_period), models_dir
    )
    predictions = upgrades.predict_failure_risk(
        features.filter(~in_training_period), model_path
    )
    upgrades.evaluate_failure_model(predictions).write.json(f"{model_path}/quality")
    return predictions.select("run_id", "risk")


def upgrade_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit upgrade duration against package count for each platform, to help plan maintenance windows."""
    return upgrades.fit_duration_model(
        extract_applied_changes(read_runs(spark, data_dir)),
        read_table(spark, data_dir, "stores"),
    )


def match_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    topics: int = 32,
) -> DataFrame:
    """Discover topics in the keyword matches, such as faults, bills and ads, and assign a topic to each match."""
    return assign_topics(
        find_matches(read_table(spark, data_dir, "messages"), keywords), topics
    )
