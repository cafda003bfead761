"""Trace logged alerts back to their source messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.times import decode_timestamp
from fleetbell.interval import Interval
from fleetbell.operators.joins import (
    lookup_join,
    bloom_prefilter_if_large,
    bloom_prefilter,
)
from fleetbell.operators.messages import filter_inbound
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.storage import materialize

_TEXT_HASH_KEY = ["store_id", "digest"]


def trace_alerts(
    logged_alerts: DataFrame, messages: DataFrame, ledger: DataFrame, lookback: Interval
) -> DataFrame:
    """Return the ``candidates`` count, latest candidate and ledger ``action`` for each distinct logged alert.

    A candidate is an inbound message with the same store and text that had arrived and was within the lookback
    window. A text can repeat thousands of times, so alerts are not joined directly to messages. Instead, each
    message contributes +1 and -1 events to a running count, aggregated per second and looked up for each alert.
    """
    text_hash = F.unhex(F.sha2("text", 256)).alias("digest")
    alerts = materialize(
        logged_alerts.distinct().select(
            "*", text_hash, F.unix_seconds("logged_at").alias("second")
        )
    )
    prefiltered = bloom_prefilter(
        filter_inbound(messages), alerts, ["store_id", "text"]
    )
    arrival_time = F.unix_seconds("received_at")
    expiry_time = F.unix_seconds(decode_timestamp("date_ns")) + lookback.seconds + 1
    eligible = (
        prefiltered.filter(arrival_time < expiry_time)
        .select(*MESSAGE_KEY, text_hash, "date_ns", "received_at")
        .distinct()
    )

    sort_key = F.struct("date_ns", "message_id").alias("rank")
    deltas = eligible.select(
        *_TEXT_HASH_KEY,
        sort_key,
        F.stack(F.lit(2), arrival_time, F.lit(1), expiry_time, F.lit(-1)).alias(
            "second", "n"
        )
    )
    events = deltas.unionByName(
        alerts.select(*_TEXT_HASH_KEY, "second"), allowMissingColumns=True
    )
    per_second = events.groupBy(*_TEXT_HASH_KEY, "second").agg(
        F.sum("n").alias("n"), F.max("rank").alias("rank")
    )
    cumulative_window = Window.partitionBy(*_TEXT_HASH_KEY).orderBy("second")
    candidate_count = F.coalesce(F.sum("n").over(cumulative_window), F.lit(0))
    # The latest-dated message expires last, so the running max is valid while any candidate remains.
    latest_message_id = F.when(
        candidate_count > 0, F.max("rank").over(cumulative_window)["message_id"]
    )
    running_counts = per_second.select(
        *_TEXT_HASH_KEY,
        "second",
        candidate_count.alias("candidates"),
        latest_message_id.alias("message_id")
    )
    traced = materialize(alerts.join(running_counts, [*_TEXT_HASH_KEY, "second"]))

    ledger_entries = (
        bloom_prefilter_if_large(ledger, traced, MESSAGE_KEY)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    action = (
        F.when(F.isnull("message_id"), "untraced")
        .when(F.col("known"), "known")
        .otherwise("restored")
    )
    with_ledger_flag = lookup_join(traced, ledger_entries, MESSAGE_KEY)
    return with_ledger_flag.select(
        "store_id",
        "logged_at",
        "text",
        "candidates",
        "message_id",
        action.alias("action"),
    )
