"""Jobs that validate and tune alert rules and their keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetbell.defaults import OUTAGE_KEYWORDS
from fleetbell.operators import rules, traffic, verdicts
from fleetbell.operators.messages import find_matches
from fleetbell.sources.tables import read_table, read_tables


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each machine's manually edited alert rule and render its display labels."""
    return rules.describe_rules(read_table(spark, data_dir, "stores"))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each inbox's keywords against its full history to find those that never match or are redundant."""
    return rules.backtest_keywords(*read_tables(spark, data_dir, "messages", "stores"))


def keyword_hits_rollup(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = OUTAGE_KEYWORDS
) -> DataFrame:
    """Count matches and affected inboxes by day, keyword and service, with subtotals."""
    return traffic.rollup_keyword_hits(
        read_table(spark, data_dir, "messages"), keywords
    )


def keyword_accuracy(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = OUTAGE_KEYWORDS
) -> DataFrame:
    """Measure the keywords' false positives and false negatives against user-provided labels."""
    return verdicts.score_keywords(_read_labeled_messages(spark, data_dir), keywords)


def keyword_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = OUTAGE_KEYWORDS,
    max_words: int = 10
) -> DataFrame:
    """Suggest additional keywords that cover the most true outage messages missed by the current ones."""
    return verdicts.suggest_keywords(
        _read_labeled_messages(spark, data_dir), keywords, max_words
    )


def frequent_templates_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = OUTAGE_KEYWORDS,
    min_share: float = 0.005
) -> DataFrame:
    """Find the message templates that trigger the most alerts, such as ads and bills worth excluding."""
    return traffic.find_frequent_templates(
        find_matches(read_table(spark, data_dir, "messages"), keywords), min_share
    )


def _read_labeled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.join_labels(
        *read_tables(spark, data_dir, "messages", "message_labels")
    )
