"""Jobs that derive outage location, reach and duration from matched messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetbell import defaults
from fleetbell.defaults import OUTAGE_KEYWORDS
from fleetbell.interval import Interval
from fleetbell.operators import notices, traffic
from fleetbell.operators.conversations import pair_with_all_clear
from fleetbell.operators.messages import find_matches
from fleetbell.operators.outage_calendar import build_calendar_entries
from fleetbell.sinks.tables import VersionedTable
from fleetbell.sources.tables import read_table
from fleetbell.storage import create_scratch_dir


def restoration_times(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = OUTAGE_KEYWORDS,
    all_clear: str = defaults.ALL_CLEAR_KEYWORD,
    within: Interval = defaults.MAX_OUTAGE_DURATION,
) -> DataFrame:
    """Measure outage duration by pairing each outage notice with the same sender's next all-clear message."""
    return pair_with_all_clear(
        read_table(spark, data_dir, "messages"), keywords, all_clear, within
    )


def broadcast_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = OUTAGE_KEYWORDS,
    min_stores: int = 2,
) -> DataFrame:
    """Aggregate each notice received by at least ``min_stores`` inboxes into one fleet-wide alert per day."""
    return traffic.find_shared_notices(
        find_matches(read_table(spark, data_dir, "messages"), keywords), min_stores
    )


def outage_reach_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keywords: Sequence[str] = OUTAGE_KEYWORDS,
) -> DataFrame:
    """Estimate the distinct inbox count for each keyword, per day and per trailing week.

    Estimates come from persisted daily sketches. Later runs merge into these sketches, so any date range
    can be estimated without rescanning the messages.
    """
    path = f"{out_dir or create_scratch_dir(spark)}/reach_sketches"
    sketches = VersionedTable(
        spark, path, traffic.SKETCH_SCHEMA, traffic.combine_sketches
    )
    sketches.merge(
        traffic.reach_sketches(read_table(spark, data_dir, "messages"), keywords)
    )
    return traffic.estimate_reach(sketches.read())


def notice_details_extract(
    spark: SparkSession, data_dir: str, *, zone: str = defaults.DISPLAY_TIMEZONE
) -> DataFrame:
    """Extract the utility, location and announced start and end times from each notice's free text."""
    return notices.extract_notice_details(read_table(spark, data_dir, "messages"), zone)


def outage_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = defaults.DISPLAY_TIMEZONE,
    gap: Interval = defaults.OUTAGE_GAP,
) -> DataFrame:
    """List announced outages, deduplicated across the fleet, with their location, times and notified inboxes."""
    return build_calendar_entries(
        notice_details_extract(spark, data_dir, zone=zone),
        gap,
        defaults.MAX_OUTAGE_DURATION,
    )
