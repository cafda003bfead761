"""Ad hoc keyword search: one search across all inboxes, or a table of requests, each scoped to its own inbox."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.columns import bind_once, regexp_extract_or_null
from fleetbell.functions.keywords import build_keyword_patterns, contains_keyword
from fleetbell.functions.rendering import format_report_entry, format_report_heading
from fleetbell.functions.text import ascii_lower, trim_whitespace
from fleetbell.functions.times import (
    decode_timestamp,
    local_time,
    row_cutoff_ns,
    to_utc_date,
)
from fleetbell.interval import INTERVAL_PATTERN, Interval
from fleetbell.operators.joins import many_to_many_join, lookup_join, salted_lookup_join
from fleetbell.operators.messages import (
    find_matches,
    filter_inbound,
    filter_non_empty_text,
    deduplicate_messages,
    with_senders,
    filter_by_lookback,
    prefilter_by_store_cutoff,
)
from fleetbell.operators.ordered import RunningSum, with_window_measures
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.sources.tables import Inbox
from fleetbell.storage import materialize, run_concurrently

_TERM_KEY = ["store_id", "pattern"]
_BUCKET_KEY = [*_TERM_KEY, "dated_day", "received_day"]
_IN_RANGE = "date_ns >= cutoff_ns AND received_at <= asked_at"
_PATTERNS_PER_CHUNK = 256


def rank_newest_first(results: DataFrame, within: str = "store_id") -> DataFrame:
    """Add a 1-based ``result_no`` per group, ordered by date and message ID descending, then chat ID ascending."""
    # Counting the following rows in ascending order gives a descending rank; bitwise NOT inverts the chat order.
    with_sort_key = results.withColumn("chat_reversed", F.bitwise_not("chat_id"))
    order_cols = ["date_ns", "message_id", "chat_reversed"]
    with_counts = with_window_measures(
        with_sort_key, [within], order_cols, newer=RunningSum(F.lit(1), later=True)
    )
    return with_counts.select(*results.columns, (F.col("newer") + 1).alias("result_no"))


def search(
    inbox: Inbox, keywords: Sequence[str], lookback: Interval, as_of: datetime
) -> DataFrame:
    """Return matches within the lookback window, one row per linked chat, with sender and ``result_no``."""
    matches = find_matches(
        filter_by_lookback(inbox.messages, lookback, as_of), keywords
    )
    return rank_newest_first(
        with_senders(matches, inbox, "date_ns", "text", every_chat=True)
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add each request's keyword ``patterns`` and ``cutoff_ns``, plus a rejection ``reason`` if it is invalid."""
    lookback_text = ascii_lower("lookback_text")
    anchored_pattern = rf"\A{INTERVAL_PATTERN}\z"
    parsed = requests.withColumns(
        {
            "value": regexp_extract_or_null(lookback_text, anchored_pattern, 1).cast(
                "int"
            ),
            "unit": regexp_extract_or_null(lookback_text, anchored_pattern, 2),
        }
    )
    reason = F.when(F.isnull("keywords_csv"), "no_keywords").when(
        F.isnull("unit"), "bad_interval"
    )
    return parsed.select(
        *requests.columns,
        build_keyword_patterns("keywords_csv").alias("patterns"),
        row_cutoff_ns("asked_at", "value", "unit").alias("cutoff_ns"),
        reason.alias("reason"),
    )


def execute_search_requests(requests: DataFrame, inbox: Inbox) -> DataFrame:
    """Run the valid requests from :func:`parse_requests`, returning one row per request, hit and linked chat.

    Avoids comparing each request with every message in its store. Each text is scanned once per distinct
    keyword requested for that store, and the hits are bucketed by keyword and day. A request then joins
    only the buckets that match its keywords and overlap its time range. That join carries only IDs;
    the message text is joined back at the end.
    """
    terms = requests.filter("reason IS NULL").select(
        "request_id",
        "store_id",
        F.explode("patterns").alias("pattern"),
        "cutoff_ns",
        "asked_at",
    )
    matches = materialize(_match_patterns(terms, inbox.messages))
    day_cols = {
        "dated_day": to_utc_date(decode_timestamp("date_ns")),
        "received_day": to_utc_date("received_at"),
    }
    hits = matches.withColumn("pattern", F.explode("patterns")).withColumns(day_cols)
    hits = hits.select(*_BUCKET_KEY, "message_id", "date_ns", "received_at")
    buckets = hits.groupBy(*_BUCKET_KEY).agg(
        F.max("date_ns").alias("date_ns"), F.min("received_at").alias("received_at")
    )
    request_buckets = (
        lookup_join(terms, buckets, _TERM_KEY, "inner")
        .filter(_IN_RANGE)
        .drop("date_ns", "received_at")
    )
    request_hits = (
        many_to_many_join(hits, request_buckets, _BUCKET_KEY, salt_by="message_id")
        .filter(_IN_RANGE)
        .select("request_id", *MESSAGE_KEY)
    )
    message_details = with_senders(
        deduplicate_messages(matches.drop("patterns")),
        inbox,
        "date_ns",
        "text",
        every_chat=True,
    )
    return lookup_join(request_hits.distinct(), message_details, MESSAGE_KEY, "inner")


def summarize_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, unless rejected, its ``hits``, ``result_rows`` and newest message ID."""
    rows_per_hit = results.groupBy("request_id", "date_ns", "message_id").count()
    totals = rows_per_hit.groupBy("request_id").agg(
        F.count("*").alias("hits"),
        F.sum("count").alias("result_rows"),
        F.max_by("message_id", F.struct("date_ns", "message_id")).alias(
            "newest_message_id"
        ),
    )
    is_valid = F.isnull("reason")
    return requests.join(totals, "request_id", "left").select(
        "request_id",
        F.when(is_valid, "ok").otherwise("rejected").alias("status"),
        *(
            F.when(is_valid, F.coalesce(name, F.lit(0))).alias(name)
            for name in ("hits", "result_rows")
        ),
        "newest_message_id",
    )


def build_report_blocks(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``(request_id, block_no, block)``: each valid request's heading, then its results with times in ``zone``."""
    ranked = rank_newest_first(results, within="request_id")
    entry = format_report_entry(
        local_time(decode_timestamp("date_ns"), F.col("zone")), "sender", "text"
    )
    request_counts = requests.filter("reason IS NULL").join(
        ranked.groupBy("request_id").count(), "request_id", "left"
    )
    keywords = F.replace(trim_whitespace("keywords_csv"), F.lit(","), F.lit(", "))
    heading = format_report_heading(
        F.coalesce("count", F.lit(0)), keywords, trim_whitespace("lookback_text")
    )
    blocks = ranked.select("request_id", "result_no", entry).union(
        request_counts.select("request_id", F.lit(0), heading)
    )
    return blocks.toDF("request_id", "block_no", "block")


def _match_patterns(terms: DataFrame, messages: DataFrame) -> DataFrame:
    """Return matching messages with their ``patterns``, searching the widest range requested per store and pattern.

    Each store's patterns are grouped into chunks (almost always one), so a text is lowercased once and stays one row.
    """
    term_ranges = terms.groupBy(*_TERM_KEY).agg(
        F.min("cutoff_ns").alias("cutoff_ns"), F.max("asked_at").alias("asked_at")
    )
    term_ranges = materialize(term_ranges)
    chunks, recent_messages = run_concurrently(
        terms.sparkSession,
        lambda: _chunk_patterns(term_ranges),
        lambda: _prefilter_messages(messages, term_ranges),
    )
    joined = salted_lookup_join(
        filter_non_empty_text(recent_messages),
        chunks,
        ["store_id"],
        "inner",
        counted=recent_messages,
    )

    def find_matching_patterns(lower_text: Column) -> Column:
        def matches_term(term: Column) -> Column:
            in_range = (F.col("date_ns") >= term["cutoff_ns"]) & (
                F.col("received_at") <= term["asked_at"]
            )
            return in_range & contains_keyword(lower_text, term["pattern"])

        return F.filter("asked", matches_term)["pattern"]

    # A generator evaluates the match expression once; a row filter would re-evaluate it.
    patterns = F.explode(
        F.filter(
            F.array(bind_once(ascii_lower("text"), find_matching_patterns)),
            lambda matched: F.size(matched) > 0,
        )
    )
    output_cols = (*MESSAGE_KEY, "handle_id", "date_ns", "received_at", "text")
    return joined.select(*output_cols, patterns.alias("patterns")).distinct()


def _chunk_patterns(term_ranges: DataFrame) -> DataFrame:
    chunk_counts = term_ranges.groupBy("store_id").agg(
        F.ceil(F.count("*") / _PATTERNS_PER_CHUNK).alias("bundles")
    )
    by_chunk = lookup_join(term_ranges, chunk_counts, ["store_id"]).groupBy(
        "store_id", F.pmod(F.xxhash64("pattern"), "bundles")
    )
    chunk_terms = F.sort_array(
        F.collect_list(F.struct("pattern", "cutoff_ns", "asked_at"))
    )
    return materialize(
        by_chunk.agg(chunk_terms.alias("asked")).select("store_id", "asked")
    )


def _prefilter_messages(messages: DataFrame, term_ranges: DataFrame) -> DataFrame:
    (latest_request_micros,) = term_ranges.agg(F.max(F.unix_micros("asked_at"))).first()
    return prefilter_by_store_cutoff(
        filter_inbound(messages),
        term_ranges,
        F.timestamp_micros(F.lit(latest_request_micros or 0)),
    )
