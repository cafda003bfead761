"""Jobs that evaluate polling: schedule replay, missed alerts and coverage gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetbell import defaults
from fleetbell.functions.sections import contains_watch_term
from fleetbell.interval import Interval
from fleetbell.operators import coverage, polls
from fleetbell.operators.digests import build_digest_sections
from fleetbell.operators.traffic import estimate_delay_quantiles
from fleetbell.sources.host_files import logged_polls
from fleetbell.sources.tables import read_inbox, read_runs, read_table


def poll_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    period: Interval = defaults.POLL_INTERVAL,
    lookback: Interval = defaults.LOOKBACK,
) -> DataFrame:
    """Replay the full history to find which messages would alert at which poll, assuming no arrival delay."""
    replayed_alerts = polls.select_zero_delay_winners(
        read_inbox(spark, data_dir), keywords, period, lookback
    )
    return replayed_alerts.select("store_id", "message_id", "sender", "poll_at")


def missed_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    period: Interval = defaults.POLL_INTERVAL,
    lookback: Interval = defaults.LOOKBACK,
) -> DataFrame:
    """List the matches that the scheduled alert job never reports, with the reason for each."""
    return polls.missed_matches(read_inbox(spark, data_dir), keywords, period, lookback)


def poll_schedule_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    period_minutes: Sequence[int] = (5, 15, 30, 60),
    lookback_minutes: Sequence[int] = (30, 60, 360, 1440),
) -> DataFrame:
    """Compare poll intervals and lookbacks over the full history by alerts sent, missed matches and latency."""
    return polls.compare_schedules(
        read_inbox(spark, data_dir), keywords, period_minutes, lookback_minutes
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per service, to help choose a lookback that covers most late messages."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "messages"))


def poll_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    lookback: Interval = defaults.LOOKBACK,
) -> DataFrame:
    """Find time ranges not covered by any completed poll, and count the matches in each gap."""
    poll_records = logged_polls(read_table(spark, data_dir, "host_files"))
    return coverage.find_coverage_gaps(
        poll_records, read_table(spark, data_dir, "messages"), keywords, lookback
    )


def watched_upgrade_blackouts(
    spark: SparkSession,
    data_dir: str,
    *,
    watch_term: str = defaults.WATCH_TERM,
    polled_within: Interval = defaults.BLACKOUT_WINDOW,
) -> DataFrame:
    """Report whether upgrading the watched package broke a machine's alert job, and for how long."""
    matching_runs = read_runs(spark, data_dir).filter(
        contains_watch_term("output", watch_term)
    )
    watched_upgrades = build_digest_sections(matching_runs).filter(
        contains_watch_term("section", watch_term)
    )
    return coverage.find_post_upgrade_poll_failures(
        watched_upgrades,
        logged_polls(read_table(spark, data_dir, "host_files")),
        polled_within,
    )
