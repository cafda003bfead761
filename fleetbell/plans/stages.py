"""Individual stages of the alert, search and digest jobs, run on full tables with the default settings.

Use these to inspect intermediate results when an alert is missing or a digest looks wrong.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import defaults
from fleetbell.functions import keywords, rendering, sections, times
from fleetbell.interval import Interval
from fleetbell.operators import alerts, digests, messages, runs, search
from fleetbell.sinks.ledger import get_or_create_ledger
from fleetbell.sinks.outbox import AlertOutbox
from fleetbell.sinks.reports import write_text_report
from fleetbell.sinks.transports import accept_all
from fleetbell.sources.schemas import MESSAGE_KEY, STEP_KEY
from fleetbell.sources.snapshots import Snapshots
from fleetbell.sources.tables import (
    INBOX_TABLES,
    read_inbox,
    read_ledger,
    read_runs,
    read_table,
)
from fleetbell.storage import create_scratch_dir


def scan_message_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per store in each of the four inbox tables."""
    tables = zip(INBOX_TABLES, read_inbox(spark, data_dir))
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "store_id") for name, df in tables
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table_name", "store_id")
        .agg(F.count("*").alias("row_count"))
    )


def ingest_sqlite_stores(
    spark: SparkSession, data_dir: str, *, table: str = "handles"
) -> DataFrame:
    """Read one inbox table from all readable SQLite snapshots."""
    return Snapshots.decode(
        read_table(spark, data_dir, "store_snapshots"), [table]
    ).table(table)


def scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs marked as notified in the ledger."""
    return read_ledger(spark, data_dir).distinct()


def inbound_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound messages."""
    return messages.filter_inbound(read_table(spark, data_dir, "messages"))


def non_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with non-empty text."""
    return messages.filter_non_empty_text(read_table(spark, data_dir, "messages"))


def keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound messages that contain an outage keyword."""
    return messages.filter_by_keywords(
        read_table(spark, data_dir, "messages"), defaults.OUTAGE_KEYWORDS
    )


def lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages dated within or after the poll's lookback window."""
    return messages.filter_by_lookback(
        read_table(spark, data_dir, "messages"), defaults.LOOKBACK, defaults.AS_OF
    )


def join_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to its chat links."""
    joined_messages = messages.join_membership(
        _read_distinct_messages(spark, data_dir), _read_distinct_links(spark, data_dir)
    )
    return joined_messages.select(*MESSAGE_KEY, "chat_id")


def join_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to its linked chats to add the chat identifier."""
    links_with_chats = messages.join_chat(
        _read_distinct_links(spark, data_dir), read_table(spark, data_dir, "chats")
    )
    joined_messages = messages.join_membership(
        _read_distinct_messages(spark, data_dir), links_with_chats
    )
    return joined_messages.select(*MESSAGE_KEY, "chat_id", "chat_identifier")


def join_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to its handle to add the uncanonicalized ID."""
    joined_messages = messages.join_handle(
        _read_distinct_messages(spark, data_dir), read_table(spark, data_dir, "handles")
    )
    return joined_messages.select(*MESSAGE_KEY, "handle_id", "uncanonicalized_id")


def resolve_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the sender for each message and linked chat."""
    return messages.history_with_senders(read_inbox(spark, data_dir)).select(
        *MESSAGE_KEY, "chat_id", "sender"
    )


def format_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each handle as it would appear in an alert."""
    handles = read_table(spark, data_dir, "handles")
    return handles.withColumn(
        "shown_sender", rendering.format_sender("uncanonicalized_id")
    )


def decode_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message's ``date_ns`` to a timestamp."""
    return _read_distinct_messages(spark, data_dir).select(
        *MESSAGE_KEY, times.decode_timestamp("date_ns").alias("sent_at")
    )


def local_time(
    spark: SparkSession, data_dir: str, *, zone: str = defaults.DISPLAY_TIMEZONE
) -> DataFrame:
    """Convert each message's timestamp to local time in ``zone``."""
    return decode_timestamp(spark, data_dir).select(
        *MESSAGE_KEY, times.local_time("sent_at", zone).alias("local_time")
    )


def rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each store's lookback and keywords as they appear in its log."""
    return read_table(spark, data_dir, "stores").select(
        "store_id",
        rendering.timeframe_label("lookback_value", "lookback_unit").alias(
            "timeframe_label"
        ),
        rendering.keywords_label("keywords").alias("keywords_label"),
    )


def keyword_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search request and keyword pattern."""
    requests = read_table(spark, data_dir, "search_requests")
    return requests.select(
        "request_id",
        F.explode(keywords.build_keyword_patterns("keywords_csv")).alias("pattern"),
    )


def project_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the poll's candidates for display, before ranking."""
    return messages.project_messages(
        _load_candidates_per_chat(spark, data_dir),
        defaults.DISPLAY_TIMEZONE,
        "chat_id",
        "service",
    )


def latest_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the poll's alerts: the latest candidate per store and sender."""
    return alerts.latest_per_sender(_load_candidates(spark, data_dir)).select(
        *MESSAGE_KEY, "sender", "date_ns"
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll's fleet-wide summary line."""
    return alerts.summarize_poll_matches(
        latest_per_sender(spark, data_dir), defaults.LOOKBACK
    )


def distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the poll's alerts by message, keeping the sender that sorts first."""
    return alerts.deduplicate_alerts(latest_per_sender(spark, data_dir))


def not_yet_notified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll's alerts that are not yet recorded in the ledger."""
    return alerts.exclude_notified(
        latest_per_sender(spark, data_dir), read_ledger(spark, data_dir)
    )


def already_notified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll's alerts that are already recorded in the ledger."""
    return alerts.already_notified(
        latest_per_sender(spark, data_dir), read_ledger(spark, data_dir)
    )


def alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the body of each due alert."""
    return _due(spark, data_dir).select(*MESSAGE_KEY, "body")


def json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each message's text as a JSON webhook payload."""
    return _read_distinct_messages(spark, data_dir).select(
        *MESSAGE_KEY, rendering.build_json_payload("text").alias("payload")
    )


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the poll's alerts to a scratch copy of the ledger and return that copy."""
    ledger = get_or_create_ledger(spark, data_dir, create_scratch_dir(spark))
    ledger.append(latest_per_sender(spark, data_dir))
    return ledger.read()


def webhook_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the due alerts through a no-op transport and return the receipts."""
    outbox = AlertOutbox(spark, create_scratch_dir(spark), defaults.TEST_WEBHOOK_URL)
    outbox.store(_due(spark, data_dir).select(*MESSAGE_KEY, "date_ns", "body"))
    outbox.deliver(accept_all)
    return outbox.receipts().drop("sent_at")


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the poll's candidates within each store, newest first."""
    candidates = _load_candidates_per_chat(spark, data_dir).select(
        *MESSAGE_KEY, "chat_id", "date_ns"
    )
    return search.rank_newest_first(candidates)


def text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report for the default search and read its lines back."""
    search_terms = keywords.split_keywords(defaults.SEARCH_KEYWORDS)
    interval = Interval.parse(defaults.SEARCH_INTERVAL)
    results = search.search(
        read_inbox(spark, data_dir), search_terms, interval, defaults.AS_OF
    )
    report_dir = f"{create_scratch_dir(spark)}/report"
    write_text_report(
        messages.project_messages(results, defaults.DISPLAY_TIMEZONE, "result_no"),
        report_dir,
    )
    return spark.read.text(report_dir, lineSep="\n").toDF("line")


def step_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and final log line of each update step."""
    return runs.label_steps(read_runs(spark, data_dir)).select(
        *STEP_KEY, "outcome", "log_line"
    )


def counted_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines of each upgrade's output that are included in its digest."""
    lines = digests.explode_section_lines(
        digests.extract_upgrade_sections(read_runs(spark, data_dir))
    )
    return lines.select("run_id", "line_no", "line", "role")


def section_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each digest's lines into a single string."""
    return digests.build_digest_sections(read_runs(spark, data_dir)).select(
        "run_id", "section"
    )


def non_empty_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs with a non-empty digest."""
    return digests.build_digest_sections(read_runs(spark, data_dir)).drop("section")


def watch_flag(
    spark: SparkSession, data_dir: str, *, watch_term: str = defaults.WATCH_TERM
) -> DataFrame:
    """Flag whether each digest mentions the watched package."""
    return section_text(spark, data_dir).select(
        "run_id", sections.contains_watch_term("section", watch_term).alias("watched")
    )


def digest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the body of each digest."""
    render_args = defaults.WATCH_TERM, defaults.DIGEST_TITLE, defaults.WATCH_NOTE
    return digests.render_digests(section_text(spark, data_dir), *render_args).select(
        "run_id", "body"
    )


def _read_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.deduplicate_messages(read_table(spark, data_dir, "messages"))


def _read_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.deduplicate_links(read_table(spark, data_dir, "chat_message_join"))


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    inbox = read_inbox(spark, data_dir)
    return alerts.get_poll_candidates(
        inbox, defaults.OUTAGE_KEYWORDS, defaults.LOOKBACK, defaults.AS_OF
    )


def _load_candidates_per_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = messages.find_matches(lookback(spark, data_dir), defaults.OUTAGE_KEYWORDS)
    inbox = read_inbox(spark, data_dir, matches)
    return messages.with_senders(
        matches, inbox, "service", "date_ns", "text", every_chat=True
    )


def _due(spark: SparkSession, data_dir: str) -> DataFrame:
    due_alerts = alerts.get_due_alerts(
        _load_candidates(spark, data_dir), read_ledger(spark, data_dir)
    )
    return alerts.render_alerts(due_alerts, defaults.DISPLAY_TIMEZONE)
