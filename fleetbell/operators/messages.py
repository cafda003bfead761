"""Filter messages and resolve their senders."""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.keywords import contains_any
from fleetbell.functions.rendering import resolve_sender
from fleetbell.functions.times import (
    cutoff_ns,
    decode_timestamp,
    timestamp_literal,
    local_time,
    seconds_between,
    to_utc_date,
)
from fleetbell.interval import SECONDS_PER_UNIT, Interval
from fleetbell.operators.joins import (
    bloom_prefilter_if_large,
    salted_lookup_join,
    bloom_prefilter,
)
from fleetbell.sources.schemas import (
    CHAT_KEY,
    HANDLE_KEY,
    LINK_KEY,
    MESSAGE_DAY,
    MESSAGE_KEY,
)
from fleetbell.sources.tables import Inbox
from fleetbell.storage import materialize

_INBOUND = "is_from_me = 0"
_HAS_TEXT = "text != ''"


def filter_inbound(messages: DataFrame) -> DataFrame:
    """Keep inbound messages, excluding those with an unknown direction."""
    return messages.filter(_INBOUND)


def filter_non_empty_text(messages: DataFrame) -> DataFrame:
    """Drop messages with null or empty text. Whitespace-only text is kept."""
    return messages.filter(_HAS_TEXT)


def filter_has_handle(messages: DataFrame) -> DataFrame:
    """Keep messages that have a handle; ``handle_id`` 0 is the sentinel for none."""
    return messages.filter("handle_id != 0")


def filter_by_keywords(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep messages whose text contains one of the keywords."""
    return messages.filter(contains_any("text", keywords))


def is_match(keywords: Sequence[str]) -> Column:
    """Build a predicate for inbound messages whose non-empty text contains one of the keywords."""
    return F.expr(f"{_INBOUND} AND {_HAS_TEXT}") & contains_any("text", keywords)


def filter_inbound_hits(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep inbound messages that contain a keyword. Does not deduplicate, so it also works on streams."""
    return messages.filter(is_match(keywords))


def filter_by_lookback(
    messages: DataFrame, lookback: Interval, as_of: datetime
) -> DataFrame:
    """Keep messages dated at most ``lookback`` before ``as_of``. Future dates are kept and null dates dropped.

    Filtering on the raw column lets predicate pushdown skip old Parquet row groups. Tables partitioned
    by day also get partition pruning.
    """
    return _filter_since_cutoff(messages, cutoff_ns(timestamp_literal(as_of), lookback))


def prefilter_by_store_cutoff(
    messages: DataFrame, cutoffs: DataFrame, as_of: Column
) -> DataFrame:
    """Drop most messages older than their store's earliest ``cutoff_ns`` in ``cutoffs``, without shuffling them.

    One store with a one-year lookback must not force a year of messages to be scanned and shuffled for all
    stores. Cutoffs are therefore grouped into exponential age buckets. Each bucket's date and store bounds are
    pushed down to the Parquet scan as literals, and the result is Bloom-filtered by store and bucket.
    """
    bucketed_cutoffs = cutoffs.select(
        "store_id", "cutoff_ns", _age_bucket("cutoff_ns", as_of).alias("band")
    )
    bucket_bounds = (
        bucketed_cutoffs.groupBy("band")
        .agg(F.min("cutoff_ns"), F.min("store_id"), F.max("store_id"))
        .collect()
    )
    if not bucket_bounds:
        return messages.limit(0)
    predicates = (
        (F.col("date_ns") >= cutoff) & F.col("store_id").between(*store_range)
        for _, cutoff, *store_range in bucket_bounds
    )
    candidates = _filter_since_cutoff(
        messages, F.lit(min(bounds[1] for bounds in bucket_bounds))
    ).filter(reduce(operator.or_, predicates))
    required_buckets = bucketed_cutoffs.withColumn(
        "band", F.explode(F.sequence(F.lit(0), "band"))
    )
    return bloom_prefilter(
        candidates.withColumn("band", _age_bucket("date_ns", as_of)),
        required_buckets,
        ["store_id", "band"],
    ).drop("band")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by message key.

    Call this after filtering, since Spark cannot push a filter below it, and before joining: large numbers
    of duplicates compress so well that adaptive query execution would not detect the skew.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def find_matches(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return deduplicated inbound messages that contain a keyword."""
    return deduplicate_messages(filter_inbound_hits(messages, keywords))


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Return the distinct message-to-chat links."""
    return links.select(*LINK_KEY).distinct()


def join_membership(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Left join messages to their chat links; unlinked messages get a null ``chat_id``. Links must be distinct."""
    return messages.join(links, MESSAGE_KEY, "left")


def join_chat(links: DataFrame, chats: DataFrame) -> DataFrame:
    """Add ``chat_identifier``, null where the chat is missing.

    Call this before joining links to messages. That keeps message text out of this shuffle and avoids
    skew from a store's unlinked messages all sharing a null chat key.
    """
    return links.join(chats.select(*CHAT_KEY, "chat_identifier"), CHAT_KEY, "left")


def join_handle(
    messages: DataFrame, handles: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Add ``uncanonicalized_id``, null where the handle is missing. Busy handles, null and 0 included, are salted."""
    return salted_lookup_join(
        messages,
        handles.select(*HANDLE_KEY, "uncanonicalized_id"),
        HANDLE_KEY,
        counted=counted,
    )


def history_with_senders(inbox: Inbox) -> DataFrame:
    """Return every message, once per linked chat, with ``chat_id`` and ``sender``.

    All three lookup tables grow with the fleet, so none has a broadcast hint.
    """
    linked = join_membership(
        deduplicate_messages(inbox.messages),
        join_chat(deduplicate_links(inbox.links), inbox.chats),
    )
    return _with_resolved_sender(
        join_handle(linked, inbox.handles, counted=inbox.messages)
    )


def with_senders(
    messages: DataFrame, inbox: Inbox, *keep_columns: str, every_chat: bool = False
) -> DataFrame:
    """Resolve senders for a subset of messages, returning their IDs, ``keep_columns``, ``chat_id`` and ``sender``.

    A message whose handle has no sender yields one row per linked chat; with ``every_chat``, all messages do.
    The links table is about as large as the full message history, so the subset is materialized first and
    used to Bloom-filter the links before they are shuffled.
    """
    selected = materialize(
        join_handle(messages, inbox.handles).select(
            *MESSAGE_KEY, *keep_columns, "uncanonicalized_id"
        )
    )
    needs_chat = F.lit(True) if every_chat else F.isnull("uncanonicalized_id")
    links = bloom_prefilter_if_large(
        inbox.links, selected.filter(needs_chat), MESSAGE_KEY
    )
    linked = join_membership(
        selected.filter(needs_chat), join_chat(deduplicate_links(links), inbox.chats)
    )
    return _with_resolved_sender(
        selected.filter(~needs_chat).unionByName(linked, allowMissingColumns=True)
    )


def project_messages(messages: DataFrame, zone: str, *extra_columns: str) -> DataFrame:
    """Select the display columns: message IDs, ``extra_columns``, sender, local date and text."""
    message_date = local_time(decode_timestamp("date_ns"), zone)
    return messages.select(
        *MESSAGE_KEY,
        *extra_columns,
        "sender",
        message_date.alias("message_date"),
        "text",
    )


def _with_resolved_sender(messages: DataFrame) -> DataFrame:
    address_columns = "uncanonicalized_id", "chat_identifier"
    return messages.withColumn("sender", resolve_sender(*address_columns)).drop(
        *address_columns
    )


def _filter_since_cutoff(messages: DataFrame, cutoff: Column) -> DataFrame:
    if MESSAGE_DAY in messages.columns:
        messages = messages.filter(
            F.col(MESSAGE_DAY) >= to_utc_date(decode_timestamp(cutoff))
        )
    return messages.filter(F.col("date_ns") >= cutoff)


def _age_bucket(date_ns: str, as_of: Column) -> Column:
    """Return the age bucket: 0 up to an hour before ``as_of``, increasing by 1 each time the age doubles."""
    age_hours = (
        seconds_between(decode_timestamp(date_ns), as_of) / SECONDS_PER_UNIT["hour"]
    )
    return F.ceil(F.log2(F.greatest(age_hours, F.lit(1.0)))).cast("int")
