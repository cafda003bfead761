"""Evaluate a polling schedule in batch to find the matches it reports and the ones it misses.

Polls are not simulated individually. A match can only be superseded by one with the same or a later date,
which stays in the lookback window at least as long. A match superseded at its first poll is therefore
superseded at all later ones, so it is enough to check whether it wins (ranks highest for its sender) there.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.times import (
    MICROS_PER_SECOND,
    cutoff_ns,
    decode_timestamp,
    micros_between,
    next_poll,
)
from fleetbell.interval import Interval
from fleetbell.operators.messages import find_matches, with_senders
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.sources.tables import Inbox


def select_first_poll_winners(
    candidates: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per message that wins its first poll, ``poll_at``, keeping the smallest sender.

    ``candidates`` has one row per match and sender; extra columns are passed through. The ``partition_by``
    columns identify independent schedules. Rows are pre-aggregated to one per sender and poll, so each
    window partition scales with the number of polls rather than message volume.
    """
    sender_key = [*partition_by, "store_id", "sender"]
    sort_key = ["date_ns", "message_id"]
    extra_columns = [
        name
        for name in candidates.columns
        if name not in (*sender_key, *sort_key, "poll_at")
    ]
    per_poll = candidates.groupBy(*sender_key, "poll_at").agg(
        F.max(F.struct(*sort_key, *extra_columns)).alias("best")
    )
    sender_window = Window.partitionBy(*sender_key).orderBy("poll_at")
    winners = (
        per_poll.select(*sender_key, "poll_at", "best.*")
        .withColumn(
            "leads",
            F.max(F.struct(*sort_key)).over(sender_window) == F.struct(*sort_key),
        )
        .filter("leads")
    )
    earliest = F.min(F.struct("poll_at", "sender", "date_ns", *extra_columns)).alias(
        "first"
    )
    return (
        winners.groupBy(*partition_by, *MESSAGE_KEY)
        .agg(earliest)
        .select(*partition_by, *MESSAGE_KEY, "first.*")
    )


def build_timed_candidates(
    inbox: Inbox, keywords: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return keyword matches with their senders, dates, arrival times and any ``extra_columns``."""
    return with_senders(
        find_matches(inbox.messages, keywords),
        inbox,
        "date_ns",
        "received_at",
        *extra_columns
    ).drop("chat_id")


def select_winners_between(
    candidates: DataFrame,
    period: Interval,
    lookback: Interval,
    first_poll: int | None,
    last_poll: int,
) -> DataFrame:
    """Apply :func:`select_first_poll_winners` from ``first_poll`` to ``last_poll`` (inclusive, in Unix seconds).

    A poll sees messages received strictly before it. A match received before ``first_poll`` is a candidate
    in that poll, whether or not it won an earlier one.
    """
    poll_at = next_poll("received_at", period.seconds)
    if first_poll is not None:
        poll_at = F.greatest(poll_at, F.timestamp_seconds(F.lit(first_poll)))
    in_range = candidates.withColumn("poll_at", poll_at).filter(
        F.unix_seconds("poll_at") <= last_poll
    )
    return select_first_poll_winners(
        in_range.filter(_in_lookback(lookback)).drop("received_at")
    )


def select_zero_delay_winners(
    inbox: Inbox, keywords: Sequence[str], period: Interval, lookback: Interval
) -> DataFrame:
    """Apply :func:`select_first_poll_winners` to the full history, assuming no delivery delay."""
    first_poll = next_poll(decode_timestamp("date_ns"), period.seconds)
    candidates = build_timed_candidates(inbox, keywords).withColumn(
        "poll_at", first_poll
    )
    return select_first_poll_winners(
        candidates.filter(_in_lookback(lookback)).drop("received_at")
    )


def missed_matches(
    inbox: Inbox, keywords: Sequence[str], period: Interval, lookback: Interval
) -> DataFrame:
    """Return matches that no poll reports, with a ``reason`` of 'no_date', 'too_late' or 'superseded'."""
    candidates = build_timed_candidates(inbox, keywords).withColumn(
        "poll_at", next_poll("received_at", period.seconds)
    )
    winners = select_first_poll_winners(
        candidates.filter(_in_lookback(lookback)).drop("received_at")
    )
    reason = (
        F.when(F.isnull("date_ns"), "no_date")
        .when(_in_lookback(lookback), "superseded")
        .otherwise("too_late")
    )
    missed = candidates.dropDuplicates(MESSAGE_KEY).join(
        winners, MESSAGE_KEY, "left_anti"
    )
    return missed.select(
        *MESSAGE_KEY, F.col("poll_at").alias("first_poll"), reason.alias("reason")
    )


def compare_schedules(
    inbox: Inbox,
    keywords: Sequence[str],
    period_minutes: Sequence[int],
    lookback_minutes: Sequence[int],
) -> DataFrame:
    """Count ``alerted``, ``superseded`` and ``too_late`` matches per period and lookback, with the mean wait.

    Matches without a date are excluded. Ranking does not depend on the lookback, so winners are computed
    once per period and each lookback only needs a conditional aggregation.
    """
    periods = F.explode(F.lit(sorted(set(period_minutes)))).alias("period_minutes")
    candidates = build_timed_candidates(inbox, keywords).filter("date_ns IS NOT NULL")

    def explode_periods(df: DataFrame) -> DataFrame:
        return df.select("*", periods).withColumn(
            "poll_at", next_poll("received_at", F.col("period_minutes") * 60)
        )

    def build_lookback_metrics(minutes: int) -> Column:
        in_lookback = _in_lookback(Interval(minutes, "minute"))
        is_winner = F.col("won")
        wait_seconds = micros_between("received_at", "poll_at") / MICROS_PER_SECOND
        return F.struct(
            F.lit(minutes).alias("lookback_minutes"),
            F.count_if(is_winner & in_lookback).alias("alerted"),
            (
                F.count_if(~is_winner & in_lookback)
                - F.count_if(is_winner & in_lookback)
            ).alias("superseded"),
            F.count_if(~is_winner & ~in_lookback).alias("too_late"),
            F.avg(F.when(is_winner & in_lookback, wait_seconds)).alias(
                "mean_wait_seconds"
            ),
        )

    # Each match appears once with won=False, and winners again with won=True. Placeholder rows preserve empty periods.
    matches = explode_periods(candidates.dropDuplicates(MESSAGE_KEY)).withColumn(
        "won", F.lit(False)
    )
    winners = select_first_poll_winners(
        explode_periods(candidates), ["period_minutes"]
    ).withColumn("won", F.lit(True))
    placeholders = candidates.sparkSession.range(1).select(periods)
    combined = matches.unionByName(winners).unionByName(
        placeholders, allowMissingColumns=True
    )
    per_lookback = F.array(
        *map(build_lookback_metrics, sorted(set(lookback_minutes)))
    ).alias("lookbacks")
    return (
        combined.groupBy("period_minutes")
        .agg(per_lookback)
        .select("period_minutes", F.inline("lookbacks"))
    )


def _in_lookback(lookback: Interval) -> Column:
    return F.col("date_ns") >= cutoff_ns("poll_at", lookback)
