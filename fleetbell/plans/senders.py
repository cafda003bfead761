"""Reports on the senders of matched messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetbell.defaults import OUTAGE_KEYWORDS
from fleetbell.operators import senders
from fleetbell.operators.messages import find_matches, with_senders
from fleetbell.sources.tables import read_inbox


def top_alert_senders(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = OUTAGE_KEYWORDS,
    places: int = 3,
) -> DataFrame:
    """Return the top senders by match count for each inbox."""
    return senders.rank_top_senders(_matches(spark, data_dir, keywords), places)


def match_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = OUTAGE_KEYWORDS,
    baseline_hours: int = 168,
    min_stores: int = 3,
    min_factor: int = 5,
) -> DataFrame:
    """Detect widespread outages: hours in which a sender's notices reach far more inboxes than its baseline."""
    matches = _matches(spark, data_dir, keywords, "received_at")
    return senders.detect_hourly_spikes(matches, baseline_hours, min_stores, min_factor)


def sender_spellings(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = OUTAGE_KEYWORDS
) -> DataFrame:
    """Find senders that display identically but are ranked separately, and so can alert twice in one poll."""
    return senders.find_look_alike_senders(_matches(spark, data_dir, keywords))


def sender_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants and changed numbers to one identity per sender, across all inboxes."""
    return senders.resolve_sender_identities(read_inbox(spark, data_dir))


def _matches(
    spark: SparkSession, data_dir: str, keywords: Sequence[str], *extra_cols: str
) -> DataFrame:
    inbox = read_inbox(spark, data_dir)
    return with_senders(find_matches(inbox.messages, keywords), inbox, *extra_cols)
