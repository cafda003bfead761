"""Alert jobs: notify once for each sender's latest outage message within the lookback window, per inbox."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import defaults
from fleetbell.functions.times import timestamp_literal, to_utc_date
from fleetbell.interval import Interval
from fleetbell.operators import alerts, polls, rules
from fleetbell.operators.messages import is_match, with_senders, filter_by_lookback
from fleetbell.sinks.ledger import read_combined_entries, get_or_create_ledger
from fleetbell.sinks.outbox import AlertOutbox, require_webhook
from fleetbell.sinks.tables import append_new
from fleetbell.sinks.transports import HTTP, Transport, accept_all
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.sources.snapshots import Snapshots
from fleetbell.sources.tables import read_inbox, read_table
from fleetbell.storage import run_concurrently, create_scratch_dir


def run_alert_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    webhook_url: str,
    poll_at: datetime,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    lookback: Interval = defaults.LOOKBACK,
    zone: str = defaults.DISPLAY_TIMEZONE,
    audit: bool = False,
    transport: Transport | None = HTTP,
) -> DataFrame:
    """Poll every inbox once, post the alerts that are due, and return them.

    Alerts are written to the outbox, then recorded in the ledger, then posted. Rerunning with the same
    ``out_dir`` creates no duplicate alerts but retries undelivered ones. With ``audit``, every
    candidate's outcome is also written to the audit log.
    """
    require_webhook(webhook_url)
    inbox = read_inbox(spark, data_dir)
    outbox = AlertOutbox(spark, out_dir, webhook_url)
    candidates, ledger = run_concurrently(
        spark,
        lambda: alerts.get_poll_candidates(inbox, keywords, lookback, poll_at),
        lambda: get_or_create_ledger(spark, data_dir, out_dir),
    )
    ledger_entries = read_combined_entries(spark, data_dir, out_dir)
    if audit:
        _append_audit_log(candidates, ledger_entries, poll_at, out_dir)
    due_alerts = alerts.render_alerts(
        alerts.get_due_alerts(candidates, ledger_entries), zone
    )
    outbox_rows = due_alerts.select(
        *MESSAGE_KEY,
        "sender",
        "service",
        "message_date",
        "shown_sender",
        "body",
        "date_ns",
    )
    stored = outbox.store_and_mark(outbox_rows, ledger, poll_at.timestamp())
    outbox.deliver(transport)
    return stored.drop("date_ns")


def keyword_alerts(
    spark: SparkSession, data_dir: str, *, poll_at: datetime = defaults.AS_OF
) -> DataFrame:
    """Dry-run the alert job with the default rule, executing every step without sending anything."""
    out_dir = create_scratch_dir(spark)
    webhook_url = defaults.TEST_WEBHOOK_URL
    return run_alert_job(
        spark,
        data_dir,
        out_dir,
        webhook_url=webhook_url,
        poll_at=poll_at,
        transport=accept_all,
    )


def keyword_alerts_own_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_at: datetime = defaults.AS_OF,
    transport: Transport | None = None,
) -> DataFrame:
    """Poll all inboxes at once, using each store's keywords, lookback, time zone and webhook.

    Stores with invalid rules are quarantined with a reason and do not block other stores.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    stores = read_table(spark, data_dir, "stores")
    inbox = read_inbox(spark, data_dir)
    candidates, ledger, _ = run_concurrently(
        spark,
        lambda: with_senders(
            rules.match_store_rules(inbox.messages, stores, poll_at),
            inbox,
            "date_ns",
            "text",
        ),
        lambda: get_or_create_ledger(spark, data_dir, out_dir),
        lambda: append_new(
            rules.filter_invalid_rules(stores),
            f"{out_dir}/skipped_stores",
            ["store_id", "problem"],
        ),
    )
    outbox = AlertOutbox(spark, out_dir, stores)
    due_alerts = alerts.get_due_alerts(
        candidates, read_combined_entries(spark, data_dir, out_dir)
    )
    with_store_config = rules.with_store_zone(
        due_alerts, stores, defaults.DISPLAY_TIMEZONE, "webhook_url"
    )
    outbox_rows = alerts.render_alerts(with_store_config, F.col("zone")).select(
        *MESSAGE_KEY, "sender", "message_date", "webhook_url", "body", "date_ns"
    )
    stored = outbox.store_and_mark(outbox_rows, ledger, poll_at.timestamp())
    outbox.deliver(transport)
    return stored.drop("body", "date_ns")


def keyword_alerts_from_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_at: datetime = defaults.AS_OF,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    lookback: Interval = defaults.LOOKBACK,
    zone: str = defaults.DISPLAY_TIMEZONE,
    webhook_url: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Poll each machine's latest readable inbox database snapshot, and record the stores that have none."""
    out_dir = out_dir or create_scratch_dir(spark)
    files = read_table(spark, data_dir, "store_snapshots")
    snapshots = Snapshots.newest_readable(files, keep_message=is_match(keywords))
    unreadable_stores = (
        snapshots.newest()
        .filter("snapshot_id IS NULL")
        .select("store_id", timestamp_literal(poll_at).alias("poll_at"))
    )
    append_new(
        unreadable_stores, f"{out_dir}/unreadable_stores", ["store_id", "poll_at"]
    )

    ledger = get_or_create_ledger(spark, data_dir, out_dir)
    outbox = AlertOutbox(spark, out_dir, webhook_url)
    candidates = alerts.get_poll_candidates(
        snapshots.newest_inbox(), keywords, lookback, poll_at, "snapshot_id"
    )
    due_alerts = alerts.render_alerts(
        alerts.get_due_alerts(
            candidates, read_combined_entries(spark, data_dir, out_dir)
        ),
        zone,
    )
    outbox_rows = due_alerts.select(
        *MESSAGE_KEY, "snapshot_id", "sender", "date_ns", "text", "body"
    )
    stored = outbox.store_and_mark(outbox_rows, ledger, poll_at.timestamp())
    outbox.deliver(transport)
    return stored.drop("body")


def alert_catch_up(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    until: datetime = defaults.AS_OF,
    stopped_for: Interval = defaults.CATCH_UP_WINDOW,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    lookback: Interval = defaults.LOOKBACK,
    period: Interval = defaults.POLL_INTERVAL,
    zone: str = defaults.DISPLAY_TIMEZONE,
    webhook_url: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Backfill all missed polls in one pass, skipping alerts already in the ledger.

    Resumes after the last poll checkpointed under ``out_dir``; a first run covers the ``stopped_for``
    interval before ``until``. The last poll is checkpointed in the same step that records its alerts.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    inbox = read_inbox(spark, data_dir)
    ledger = get_or_create_ledger(spark, data_dir, out_dir)
    outbox = AlertOutbox(spark, out_dir, webhook_url)
    last_poll = period.floor(int(until.timestamp()))
    first_poll = (
        ledger.next_poll(period)
        or period.floor(last_poll - stopped_for.seconds) + period.seconds
    )

    recent_messages = filter_by_lookback(
        inbox.messages, lookback, datetime.fromtimestamp(first_poll, until.tzinfo)
    )
    candidates = polls.build_timed_candidates(
        inbox._replace(messages=recent_messages), keywords, "text"
    )
    selected_matches = polls.select_winners_between(
        candidates, period, lookback, first_poll, last_poll
    )
    due_alerts = alerts.render_alerts(
        alerts.exclude_notified(
            selected_matches, read_combined_entries(spark, data_dir, out_dir)
        ),
        zone,
    )
    stored = outbox.store_and_mark(due_alerts, ledger, last_poll)
    outbox.deliver(transport)
    return stored.select(*MESSAGE_KEY, "sender", "poll_at")


def alert_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_at: datetime = defaults.AS_OF,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    lookback: Interval = defaults.LOOKBACK,
) -> DataFrame:
    """Record each candidate's outcome for one poll: 'sent', 'already_notified' or 'skipped'.

    Shows what the alert job would do given the current ledger, without sending alerts or updating the ledger.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    candidates = alerts.get_poll_candidates(
        read_inbox(spark, data_dir), keywords, lookback, poll_at
    )
    return _append_audit_log(
        candidates, read_combined_entries(spark, data_dir, out_dir), poll_at, out_dir
    )


def poll_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    poll_at: datetime = defaults.AS_OF,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    lookback: Interval = defaults.LOOKBACK,
) -> DataFrame:
    """Return a summary line per inbox for one poll, including inboxes with no matches."""
    latest_matches = alerts.latest_per_sender(
        alerts.get_poll_candidates(
            read_inbox(spark, data_dir), keywords, lookback, poll_at
        )
    )
    return alerts.summarize_matches_by_store(
        latest_matches, read_table(spark, data_dir, "stores"), lookback
    )


def _append_audit_log(
    candidates: DataFrame, ledger: DataFrame, poll_at: datetime, out_dir: str
) -> DataFrame:
    outcomes = alerts.get_poll_outcomes(candidates, ledger)
    poll_ts = timestamp_literal(poll_at)
    poll_day = to_utc_date(timestamp_literal(poll_at))
    entries = outcomes.select(
        *MESSAGE_KEY,
        poll_ts.alias("poll_at"),
        "senders_won",
        "outcome",
        poll_day.alias("poll_day"),
    )
    path = f"{out_dir}/alert_audit"
    audit_log = append_new(
        entries,
        path,
        [*MESSAGE_KEY, "poll_at"],
        by_day="poll_day",
        scope=F.col("poll_day") == poll_day,
    )
    return audit_log.filter(F.col("poll_at") == poll_ts).drop("poll_day")
