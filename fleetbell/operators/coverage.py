"""Detect coverage gaps in each machine's local alert job from its logged polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.times import (
    MICROS_PER_SECOND,
    decode_timestamp,
    micros_between,
    seconds_between,
)
from fleetbell.interval import Interval
from fleetbell.operators.messages import filter_inbound_hits
from fleetbell.operators.ordered import NearestNonNull, RunningSum, with_window_measures


def find_coverage_gaps(
    polls: DataFrame, messages: DataFrame, keywords: Sequence[str], lookback: Interval
) -> DataFrame:
    """Return the uncovered periods between a store's consecutive completed polls, with missed match counts.

    Polls and matches are unioned into one timeline per store, so each row's enclosing polls can be found
    without a range join.
    """
    completed = polls.filter("status = 'completed'").select(
        "store_id", F.col("polled_at").alias("at")
    )
    matches = filter_inbound_hits(
        messages.filter("date_ns IS NOT NULL"), keywords
    ).select("store_id", decode_timestamp("date_ns").alias("at"), "message_id")
    # A poll has a null message id, so it sorts before a match in the same second.
    poll_time = F.when(F.isnull("message_id"), F.col("at"))
    timeline = with_window_measures(
        matches.unionByName(completed, allowMissingColumns=True).distinct(),
        ["store_id"],
        ["at", "message_id"],
        last_poll=NearestNonNull(poll_time),
        next_poll=NearestNonNull(poll_time, later=True),
    )
    with_gap_bounds = timeline.withColumns(
        {
            "gap_start": F.coalesce(poll_time, "last_poll"),
            "gap_end": F.timestamp_seconds(
                F.unix_seconds("next_poll") - lookback.seconds
            ),
        }
    )
    return (
        with_gap_bounds.filter("gap_start < gap_end")
        .groupBy("store_id", "gap_start", "gap_end")
        .agg(F.expr("count_if(gap_start < at AND at < gap_end) AS missed_matches"))
    )


def find_post_upgrade_poll_failures(
    upgrades: DataFrame, polls: DataFrame, max_delay: Interval
) -> DataFrame:
    """Count the failed polls until recovery for each upgrade whose store next polled within ``max_delay``.

    ``blind_seconds`` is the time from the first of those failures to ``recovered_at``, the next completed poll.
    """
    finished = (
        polls.filter("status != 'cut_off'")
        .groupBy("store_id", F.col("polled_at").alias("at"))
        .agg(F.expr("bool_or(status = 'completed') AS completed"))
    )
    # A poll has a null run id, so one with the same timestamp as an upgrade sorts before it and is not counted.
    events = upgrades.select("store_id", F.col("started_at").alias("at"), "run_id")
    order_cols = ["at", "run_id"]
    event_time = F.col("at")
    failed = ~F.col("completed")
    timeline = with_window_measures(
        events.unionByName(finished, allowMissingColumns=True),
        ["store_id"],
        order_cols,
        recovered_at=NearestNonNull(F.when(F.col("completed"), event_time), later=True),
    )
    failure_streaks = with_window_measures(
        timeline.filter("completed IS NOT TRUE"),
        ["store_id", "recovered_at"],
        order_cols,
        failed_polls=RunningSum(F.when(failed, 1), later=True),
        blind_from=NearestNonNull(F.when(failed, event_time), later=True),
    )
    next_poll = F.coalesce("blind_from", "recovered_at")
    poll_delay = micros_between("at", next_poll)
    return failure_streaks.filter(
        F.isnotnull("run_id") & (poll_delay <= max_delay.seconds * MICROS_PER_SECOND)
    ).select(
        "run_id",
        "store_id",
        event_time.alias("upgraded_at"),
        "recovered_at",
        "failed_polls",
        seconds_between(next_poll, "recovered_at").alias("blind_seconds"),
    )
