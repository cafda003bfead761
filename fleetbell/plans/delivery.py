"""Jobs for ledger maintenance, delivery reconciliation and redelivery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetbell import defaults
from fleetbell.interval import Interval
from fleetbell.operators import deliveries
from fleetbell.operators.tracing import trace_alerts
from fleetbell.sinks.ledger import (
    Ledger,
    read_current_entries,
    read_combined_entries,
    get_or_create_ledger,
)
from fleetbell.sinks.outbox import MAX_TRIES, Outbox
from fleetbell.sinks.tables import append_new
from fleetbell.sinks.transports import HTTP, Transport, unreliable_stand_in
from fleetbell.sources.host_files import ledger_lines, parse_logged_alerts
from fleetbell.sources.schemas import MESSAGE_KEY, SCHEMAS
from fleetbell.sources.tables import read_ledger, read_table, read_tables
from fleetbell.storage import materialize, run_concurrently, create_scratch_dir


def run_redelivery_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    max_tries: int = MAX_TRIES,
    transport: Transport | None = HTTP,
) -> DataFrame:
    """Resend alerts that were marked as notified but never delivered, each to its store's webhook.

    Returns each of these alerts with its ``tries`` count and ``state``. Undelivered alerts remain in the
    outbox, and later runs retry them against the store's current webhook.
    """
    attempts, messages, stores = read_tables(
        spark, data_dir, "delivery_attempts", "messages", "stores"
    )
    outbox = Outbox(spark, f"{out_dir}/redelivery", SCHEMAS["ledger"], stores)
    outbox.store(
        deliveries.undelivered(read_ledger(spark, data_dir), attempts, messages)
    )
    outbox.deliver(transport, max_tries)
    return outbox.states("earlier_attempts bigint, payload string").drop("webhook_url")


def webhook_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the redelivery job with a fake transport that rejects first attempts and revoked webhooks."""
    return run_redelivery_job(
        spark, data_dir, create_scratch_dir(spark), transport=unreliable_stand_in
    )


def ledger_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the machines' ledger files (one ID per line) into the ledger, quarantining malformed lines.

    Returns each ID, whether it was already in the ledger, and the number of file lines that contain it.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    lines = ledger_lines(read_table(spark, data_dir, "host_files"))
    valid_lines = lines.filter("message_id IS NOT NULL")
    malformed_lines = lines.filter("message_id IS NULL").drop("message_id")
    ledger = get_or_create_ledger(spark, data_dir, out_dir)
    existing_entries = ledger.read()
    run_concurrently(
        spark,
        lambda: ledger.append(valid_lines),
        lambda: append_new(
            malformed_lines, f"{out_dir}/malformed_ledger_lines", ["file_id", "line_no"]
        ),
    )
    return deliveries.compare_ledger_with_files(existing_entries, valid_lines)


def logged_alert_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lookback: Interval = defaults.LOOKBACK,
) -> DataFrame:
    """Trace alerts that machines logged as sent to their source messages, and restore missing ledger entries.

    An alert is 'untraced' if no message matches, 'known' if its message is in the ledger, and 'restored' otherwise.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    files, messages = read_tables(spark, data_dir, "host_files", "messages")
    traced = trace_alerts(
        parse_logged_alerts(files),
        messages,
        read_combined_entries(spark, data_dir, out_dir),
        lookback,
    )
    get_or_create_ledger(spark, data_dir, out_dir).append(
        traced.filter("action = 'restored'")
    )
    return traced


def ledger_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    longest_lookback: Interval = defaults.LEDGER_RETENTION,
) -> DataFrame:
    """Compact the ledger to the entries still needed to prevent duplicate alerts, and archive the rest.

    The archive is written before the ledger is atomically replaced, so no entries are lost.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    entries = read_current_entries(spark, data_dir, out_dir)
    messages = read_table(spark, data_dir, "messages")
    actions = materialize(
        deliveries.plan_ledger_compaction(entries, messages, longest_lookback, as_of)
    )
    append_new(
        actions.filter("action = 'archive'").select(*MESSAGE_KEY),
        f"{out_dir}/ledger_archive",
        MESSAGE_KEY,
    )
    Ledger(spark, out_dir).replace(actions.filter("action = 'keep'"))
    return actions


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger against delivery attempts to find lost, duplicated or unrecorded alerts."""
    return deliveries.reconcile_deliveries(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "delivery_attempts")
    )


def webhook_outages(
    spark: SparkSession, data_dir: str, *, min_failures: int = 3
) -> DataFrame:
    """Find streaks of consecutive delivery failures for each webhook."""
    attempts, stores = read_tables(spark, data_dir, "delivery_attempts", "stores")
    return deliveries.find_webhook_failure_streaks(attempts, stores, min_failures)
