"""Sender analytics: top senders, spike detection and identity resolution.

Functions that take ``matches`` expect at least one row per match and ``sender``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.rendering import format_sender
from fleetbell.functions.times import floor_time
from fleetbell.interval import SECONDS_PER_UNIT
from fleetbell.operators.graphs import connected_components
from fleetbell.operators.joins import lookup_join
from fleetbell.operators.messages import filter_inbound, join_chat
from fleetbell.operators.ordered import top_n_per_group
from fleetbell.sources.schemas import HANDLE_KEY, MESSAGE_KEY
from fleetbell.sources.tables import Inbox

# Prefix of group chat identifiers, which do not identify a single sender.
GROUP_CHAT_PREFIX = "chat"


def rank_top_senders(matches: DataFrame, top_n: int) -> DataFrame:
    """Return each store's ``top_n`` senders by match count, with their ``share`` of the store's matches."""
    message_senders = matches.select(*MESSAGE_KEY, "sender").distinct()
    store_totals = message_senders.groupBy("store_id").agg(
        F.count_distinct("message_id").alias("all_matches")
    )
    sender_counts = message_senders.groupBy("store_id", "sender").agg(
        F.count("*").alias("matches")
    )
    top_senders = top_n_per_group(
        sender_counts,
        ["store_id"],
        top_n,
        F.desc("matches"),
        F.asc_nulls_first("sender"),
    )
    share = F.col("matches") / F.col("all_matches")
    return top_senders.join(store_totals, "store_id").select(
        "store_id", "place", "sender", "matches", share.alias("share")
    )


def detect_hourly_spikes(
    matches: DataFrame, baseline_hours: int, min_stores: int, min_factor: int
) -> DataFrame:
    """Find hours when a sender reaches at least ``min_stores`` stores and ``min_factor`` times its trailing hourly mean."""
    hour_seconds = SECONDS_PER_UNIT["hour"]
    hourly_counts = (
        matches.filter("sender IS NOT NULL")
        .groupBy("sender", floor_time("received_at", hour_seconds).alias("hour_start"))
        .agg(F.count_distinct("store_id").alias("stores"))
    )
    # There is one row per sender and hour, so window partitions scale with the time range, not the fleet size.
    baseline_window = (
        Window.partitionBy("sender")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-baseline_hours * hour_seconds, -1)
    )
    with_baseline = hourly_counts.withColumn(
        "earlier", F.coalesce(F.sum("stores").over(baseline_window), F.lit(0))
    )
    store_count = F.col("stores")
    baseline_total = F.col("earlier")
    spikes = with_baseline.filter(
        (store_count >= min_stores)
        & (store_count * baseline_hours >= baseline_total * min_factor)
    )
    return spikes.select(
        "sender",
        "hour_start",
        "stores",
        (baseline_total / baseline_hours).alias("baseline"),
    )


def find_look_alike_senders(matches: DataFrame) -> DataFrame:
    """Find senders in each store that display identically but are ranked separately, so can trigger duplicate alerts."""
    with_sender = matches.filter("sender IS NOT NULL")
    message_senders = (
        with_sender.select(*MESSAGE_KEY, "sender")
        .distinct()
        .withColumn("shown_sender", format_sender("sender"))
    )
    by_display_name = message_senders.groupBy("store_id", "shown_sender")
    variants = by_display_name.agg(
        F.sort_array(F.collect_set("sender")).alias("spellings")
    ).filter("size(spellings) > 1")
    return variants.join(
        by_display_name.agg(F.count_distinct("message_id").alias("matches")),
        ["store_id", "shown_sender"],
    )


def resolve_sender_identities(inbox: Inbox) -> DataFrame:
    """Group addresses by sender identity across the fleet, returning ``(address, group_address, group_size)``.

    An inbound message whose only chat is one-to-one links its handle to that chat's identifier.
    Identities are the connected components of these links and can span stores.
    """
    single_chat_links = (
        inbox.links.groupBy(*MESSAGE_KEY)
        .agg(F.min("chat_id").alias("chat_id"), F.max("chat_id").alias("last_chat_id"))
        .filter("chat_id = last_chat_id")
    )
    inbound = (
        filter_inbound(inbox.messages)
        .filter("handle_id IS NOT NULL")
        .dropDuplicates(MESSAGE_KEY)
    )
    handle_chat_pairs = (
        inbound.join(single_chat_links, MESSAGE_KEY)
        .select("store_id", "handle_id", "chat_id")
        .distinct()
    )
    address_pairs = lookup_join(
        join_chat(handle_chat_pairs, inbox.chats), inbox.handles, HANDLE_KEY
    )
    edges = address_pairs.filter(
        "uncanonicalized_id != '' AND chat_identifier != ''"
    ).filter(~F.col("chat_identifier").startswith(GROUP_CHAT_PREFIX))
    components = connected_components(
        edges.select("uncanonicalized_id", "chat_identifier")
    )
    return components.toDF("address", "group_address", "group_size")
