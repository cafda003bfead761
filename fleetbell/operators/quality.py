"""Data quality checks and snapshot merging for inbox exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.times import (
    MICROS_PER_SECOND,
    decode_timestamp,
    micros_between,
    to_utc_date,
)
from fleetbell.interval import Interval
from fleetbell.operators.joins import salted_lookup_join
from fleetbell.operators.messages import deduplicate_messages
from fleetbell.sources.schemas import CHAT_KEY, HANDLE_KEY, MESSAGE_DAY, MESSAGE_KEY
from fleetbell.sources.tables import Inbox

# How far a sender's clock may run ahead before the message date is treated as invalid.
MAX_CLOCK_SKEW = Interval(24, "hour")
# Target number of message and link rows per audit task, regardless of total input size.
AUDIT_ROWS_PER_TASK = 500_000

_CONTENT_COLUMNS = ["handle_id", "service", "date_ns", "is_from_me", "text"]


def with_load_status(messages: DataFrame) -> DataFrame:
    """Add each row's ``message_day`` and its ``status``: 'no_date', 'future_date', 'bad_flag' or 'loaded'."""
    sent_at = decode_timestamp("date_ns")
    has_date = F.col("date_ns") > 0
    status = (
        F.when(~F.coalesce(has_date, F.lit(False)), "no_date")
        .when(
            micros_between("received_at", sent_at)
            > MAX_CLOCK_SKEW.seconds * MICROS_PER_SECOND,
            "future_date",
        )
        .when(F.col("is_from_me").isin(0, 1), "loaded")
        .otherwise("bad_flag")
    )
    return messages.withColumns(
        {"status": status, MESSAGE_DAY: F.when(has_date, to_utc_date(sent_at))}
    )


def build_load_report(validated: DataFrame) -> DataFrame:
    """Count distinct messages, stores and dropped duplicates per status and day in :func:`with_load_status` output."""
    row_counts = validated.groupBy("status", MESSAGE_DAY, *MESSAGE_KEY).count()
    return row_counts.groupBy("status", MESSAGE_DAY).agg(
        F.count("*").alias("messages"),
        F.count_distinct("store_id").alias("stores"),
        F.sum(F.col("count") - 1).alias("repeats_dropped"),
    )


def audit_links(inbox: Inbox) -> DataFrame:
    """Count, per store, the missing or ambiguous links that leave a message without a sender or duplicate it.

    IDs compress so well that a partition sized by bytes would hold tens of millions of them. Messages and links are
    therefore streamed through hash joins with handles and chats, then repartitioned based on row count before
    any per-message aggregation.
    """
    chats = inbox.chats.select(
        *CHAT_KEY, F.isnotnull("chat_identifier").alias("chat_named")
    )
    handles = inbox.handles.select(
        *HANDLE_KEY, F.isnotnull("uncanonicalized_id").alias("handle_named")
    )
    links = inbox.links.join(chats.hint("shuffle_hash"), CHAT_KEY, "left")
    messages = inbox.messages.join(handles.hint("shuffle_hash"), HANDLE_KEY, "left")
    row_count = inbox.links.select().union(inbox.messages.select()).count()
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        -(-row_count // AUDIT_ROWS_PER_TASK),
    )

    link_flags = links.selectExpr(
        *MESSAGE_KEY,
        "chat_id",
        "true AS is_link",
        "chat_named AS named",
        "chat_named IS NULL AS dangling",
    )
    message_flags = messages.selectExpr(
        *MESSAGE_KEY,
        "false AS is_link",
        "handle_named AS named",
        "handle_id != 0 AND handle_named IS NULL AS dangling",
    )
    per_message = (
        link_flags.unionByName(message_flags, allowMissingColumns=True)
        .repartition(num_partitions, *MESSAGE_KEY)
        .distinct()
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.expr("bool_or(NOT is_link) AS present"),
            F.expr("bool_or(NOT is_link AND dangling) AS lacks_handle"),
            F.expr("bool_or(named) AS named"),
            F.expr("count_if(is_link) AS links"),
            F.expr("count_if(is_link AND dangling) AS dangling_links"),
        )
    )
    return per_message.groupBy("store_id").agg(
        F.expr("count_if(present) AS messages"),
        F.expr("count_if(present AND links = 0) AS unlinked"),
        F.expr("count_if(present AND links > 1) AS multi_chat"),
        F.expr("count_if(lacks_handle) AS missing_handle"),
        F.expr("count_if(present AND named IS NOT TRUE) AS no_sender"),
        F.expr("sum(if(present, 0, links)) AS links_without_message"),
        F.expr("sum(dangling_links) AS links_without_chat"),
    )


def merge_snapshots(
    messages: DataFrame, snapshots: DataFrame, snapshot_messages: DataFrame
) -> DataFrame:
    """Upsert snapshots into ``messages``, setting ``action`` to 'inserted', 'updated', 'deleted' or 'unchanged'.

    ``snapshots`` holds at most one snapshot per store, and ``snapshot_messages`` holds their rows. A message
    missing from a snapshot is soft-deleted only if it had arrived by the time the snapshot was taken.
    A message found only in a snapshot uses the snapshot's ``taken_at`` as its ``received_at``.
    """
    content = F.struct(*_CONTENT_COLUMNS)
    existing = deduplicate_messages(messages).select(
        *MESSAGE_KEY, "received_at", content.alias("known")
    )
    incoming = snapshot_messages.select(*MESSAGE_KEY, content.alias("seen"))
    snapshot_times = snapshots.select("store_id", "taken_at")
    joined = salted_lookup_join(
        existing.join(incoming, MESSAGE_KEY, "full"),
        snapshot_times,
        ["store_id"],
        counted=messages,
    )
    action = (
        F.when(F.isnull("known"), "inserted")
        .when(F.col("seen") != F.col("known"), "updated")
        .when(F.isnull("seen") & (F.col("received_at") <= F.col("taken_at")), "deleted")
        .otherwise("unchanged")
    )
    merged = joined.withColumns(
        {
            "action": action,
            "content": F.coalesce("seen", "known"),
            "received_at": F.coalesce("received_at", "taken_at"),
        }
    )
    return merged.select(*MESSAGE_KEY, "content.*", "received_at", "action")
