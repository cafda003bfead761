"""Jobs for searching and browsing the message history."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import defaults
from fleetbell.functions.keywords import split_keywords
from fleetbell.functions.rendering import format_sender
from fleetbell.functions.times import decode_timestamp, local_time
from fleetbell.interval import Interval
from fleetbell.operators import search
from fleetbell.operators.conversations import get_message_context
from fleetbell.operators.messages import history_with_senders, project_messages
from fleetbell.operators.rules import with_store_zone
from fleetbell.sinks.reports import (
    write_report_heading,
    write_request_reports,
    write_text_report,
)
from fleetbell.sinks.tables import append_new
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.sources.tables import read_inbox, read_table, read_tables
from fleetbell.storage import materialize, run_concurrently, create_scratch_dir


def message_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keywords: str = defaults.SEARCH_KEYWORDS,
    interval: str = defaults.SEARCH_INTERVAL,
    search_at: datetime = defaults.AS_OF,
    zone: str = defaults.DISPLAY_TIMEZONE,
) -> DataFrame:
    """Find recent inbound messages matching any of the comma-separated keywords, newest first per store.

    Each search writes its text report to a new directory, ``out_dir/search-TIME-ID``.
    """
    lookback = Interval.parse(interval)
    search_terms = split_keywords(keywords)
    matches = search.search(
        read_inbox(spark, data_dir), search_terms, lookback, search_at
    )
    results = materialize(project_messages(matches, zone, "chat_id", "result_no"))
    report_dir = f"{out_dir or create_scratch_dir(spark)}/search-{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    run_concurrently(
        spark,
        lambda: write_report_heading(
            results, f"{report_dir}/heading", search_terms, interval
        ),
        lambda: write_text_report(results, f"{report_dir}/results"),
    )
    return results.select(
        "store_id",
        "result_no",
        "message_id",
        "chat_id",
        "sender",
        "message_date",
        "text",
    )


def search_request_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    zone: str = defaults.DISPLAY_TIMEZONE,
) -> DataFrame:
    """Execute all search requests in one batch and return the totals for each request.

    Result rows are persisted, and invalid requests are quarantined with a rejection reason.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    requests = search.parse_requests(read_table(spark, data_dir, "search_requests"))
    matches = search.execute_search_requests(requests, read_inbox(spark, data_dir))
    formatted_matches = project_messages(
        matches, zone, "request_id", "chat_id", "date_ns"
    )
    results, _ = run_concurrently(
        spark,
        lambda: append_new(
            formatted_matches,
            f"{out_dir}/search_results",
            ["request_id", "message_id", "chat_id"],
        ),
        lambda: _quarantine_rejected(requests, out_dir),
    )
    return search.summarize_requests(requests, results)


def search_request_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    zone: str = defaults.DISPLAY_TIMEZONE,
) -> DataFrame:
    """Write a text report for each search request and return the report blocks.

    Dates use the store's time zone, falling back to ``zone``. The ``out_dir/search_reports/index`` table maps
    each request to its report directory. Invalid requests are quarantined with a rejection reason.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    raw_requests, stores = read_tables(spark, data_dir, "search_requests", "stores")
    requests = search.parse_requests(raw_requests)
    matches = with_store_zone(
        search.execute_search_requests(requests, read_inbox(spark, data_dir)),
        stores,
        zone,
    )
    blocks = materialize(search.build_report_blocks(requests, matches))
    run_concurrently(
        spark,
        lambda: write_request_reports(blocks, f"{out_dir}/search_reports"),
        lambda: _quarantine_rejected(requests, out_dir),
    )
    return blocks


def messages_with_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message and chat, enriched with the sender and the store's local time."""
    inbox = read_inbox(spark, data_dir)
    stores = read_table(spark, data_dir, "stores")
    history = with_store_zone(
        history_with_senders(inbox),
        stores,
        defaults.DISPLAY_TIMEZONE,
        counted=inbox.messages,
    )
    sent_at = decode_timestamp("date_ns")
    return history.select(
        *MESSAGE_KEY,
        "chat_id",
        "sender",
        format_sender("sender").alias("shown_sender"),
        sent_at.alias("sent_at"),
        local_time(sent_at, F.col("zone")).alias("local_time"),
    )


def match_context(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
) -> DataFrame:
    """Return each match with the previous and next messages in its chat."""
    messages, links = read_tables(spark, data_dir, "messages", "chat_message_join")
    return get_message_context(messages, links, keywords)


def _quarantine_rejected(requests: DataFrame, out_dir: str) -> None:
    rejected_requests = requests.filter("reason IS NOT NULL").drop(
        "patterns", "cutoff_ns"
    )
    append_new(rejected_requests, f"{out_dir}/rejected_requests", ["request_id"])
