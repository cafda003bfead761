"""Compute the result of every poll for every store, using each store's lookback window.

A sender's latest match has a *winner period* that lasts until a newer match supersedes it. It wins every poll in that
period whose lookback includes it; once it expires, so have the sender's older matches. This avoids joining matches to
polls. A store's record changes only at period boundaries, so it is computed once and reused for the polls in between.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.rendering import format_summary_line, timeframe_label
from fleetbell.functions.times import (
    decode_timestamp,
    floor_time,
    max_interval_seconds,
    next_poll,
    row_cutoff_ns,
    normalize_unit,
)
from fleetbell.interval import MONTHS_PER_UNIT, SECONDS_PER_UNIT
from fleetbell.operators.joins import bloom_prefilter_if_large, salted_lookup_join
from fleetbell.operators.rules import filter_valid_rules
from fleetbell.sources.schemas import MESSAGE_KEY

# Each store's polls are bucketed into spans of this size, so group size does not grow with schedule length.
_POLLS_PER_SPAN = 48
_RECORDS_PER_TASK = 500_000


def with_expiry(candidates: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep candidates with a valid rule, adding its lookback and an ``expiry`` (Unix seconds) past which no poll sees them."""
    lookbacks = filter_valid_rules(stores).select(
        "store_id", "lookback_value", normalize_unit("lookback_unit").alias("unit")
    )
    expiry = F.unix_seconds(decode_timestamp("date_ns")) + max_interval_seconds(
        "lookback_value", "unit"
    )
    return salted_lookup_join(candidates, lookbacks, ["store_id"], "inner").withColumn(
        "expiry", expiry
    )


def compute_winner_periods(
    candidates: DataFrame, stores: DataFrame, ledger: DataFrame, polls: range
) -> DataFrame:
    """Return one row per sender and match that wins any of ``polls``, listing those polls in ``won`` as Unix seconds.

    ``sent_at`` is the poll that sends the alert. It is set on one row per message, or none if it is already in the ledger.
    """
    first_poll = F.greatest(
        F.unix_seconds(next_poll("received_at", polls.step)), F.lit(polls.start)
    )
    eligible = with_expiry(candidates, stores).withColumn("first", first_poll)
    eligible = eligible.filter(
        (F.col("first") <= polls[-1]) & (F.col("first") <= F.col("expiry"))
    )
    sort_key = F.struct("date_ns", "message_id")
    latest = F.max(
        F.struct("date_ns", "message_id", "lookback_value", "unit", "expiry", "text")
    )
    per_poll = (
        eligible.groupBy("store_id", "sender", "first")
        .agg(latest.alias("best"))
        .select("*", "best.*")
    )

    sender_window = Window.partitionBy("store_id", "sender").orderBy("first")
    is_latest = F.coalesce(
        sort_key
        > F.max(sort_key).over(
            sender_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(True),
    )
    period_end = F.least(
        F.lead("first").over(sender_window) - polls.step, "expiry", F.lit(polls[-1])
    )
    periods = (
        per_poll.withColumn("leads", is_latest)
        .filter("leads")
        .withColumn("last", period_end)
    )

    def in_lookback(poll: Column) -> Column:
        return F.col("date_ns") >= row_cutoff_ns(
            F.timestamp_seconds(poll), "lookback_value", "unit"
        )

    # A period's cutoffs are bounded by the one at its last poll or, due to month-end clamping, at the end of that day.
    seconds_per_day = SECONDS_PER_UNIT["day"]
    end_of_day = (
        F.unix_seconds(floor_time(F.timestamp_seconds("last"), seconds_per_day))
        + seconds_per_day
        - 1
    )
    upper_bound = F.when(F.col("unit").isin(*MONTHS_PER_UNIT), end_of_day).otherwise(
        F.col("last")
    )
    period_polls = F.sequence("first", "last", F.lit(polls.step))
    won_polls = F.when(in_lookback(upper_bound), period_polls).otherwise(
        F.filter(period_polls, in_lookback)
    )
    winners = periods.select(
        *MESSAGE_KEY, "sender", "date_ns", "text", won_polls.alias("won")
    ).filter(F.size("won") > 0)
    notified = (
        bloom_prefilter_if_large(ledger, candidates, MESSAGE_KEY)
        .distinct()
        .withColumn("notified", F.lit(True))
    )
    first_won_poll = F.get("won", 0)
    is_first = (
        F.row_number().over(
            Window.partitionBy(*MESSAGE_KEY).orderBy(first_won_poll, "sender")
        )
        == 1
    )
    flagged = winners.join(notified, MESSAGE_KEY, "left")
    return flagged.withColumn(
        "sent_at", F.when(is_first & F.isnull("notified"), first_won_poll)
    ).drop("notified")


def poll_records(
    winner_periods: DataFrame, stores: DataFrame, polls: range
) -> DataFrame:
    """Return the sender count ``found``, winner IDs by outcome (newest first) and a summary per valid store and poll.

    Only one row per store and span is shuffled. Range partitioning gives evenly sized tasks, each covering a short time range.
    """
    spans = _build_poll_spans(winner_periods, stores, polls)
    num_partitions = 1 + stores.count() * len(polls) // _RECORDS_PER_TASK
    partitioned = spans.repartitionByRange(
        num_partitions, "opens", "store_id"
    ).sortWithinPartitions("opens", "store_id")

    polls_after_send = F.transform("stretches.sent_at", lambda poll: poll + polls.step)
    boundaries = F.concat(
        "stretches.start", "stretches.stop", "stretches.sent_at", polls_after_send
    )
    inner_boundaries = F.filter(
        F.array_distinct(boundaries),
        lambda poll: (poll > F.col("opens")) & (poll < F.col("closes")),
    )
    segment_bounds = F.arrays_zip(
        F.concat(F.array("opens"), "cuts").alias("since"),
        F.concat("cuts", F.array("closes")).alias("until"),
    )
    segments = partitioned.withColumn("cuts", F.sort_array(inner_boundaries)).select(
        "*", F.inline(segment_bounds)
    )

    segment_start = F.col("since")
    winners = F.filter(
        "stretches",
        lambda interval: (interval["start"] <= segment_start)
        & (segment_start < interval["stop"]),
    )
    sent_ids = F.filter("winners", lambda winner: winner["sent_at"] == segment_start)[
        "message_id"
    ]
    outcome_columns = {"found": F.size("winners").cast("bigint"), "sent_ids": sent_ids}
    derived_columns = {
        "already_notified_ids": F.array_except("winners.message_id", "sent_ids"),
        "summary": format_summary_line("found", F.col("label")),
    }
    records = (
        segments.withColumn("winners", winners)
        .withColumns(outcome_columns)
        .withColumns(derived_columns)
    )
    exploded = records.withColumn(
        "poll",
        F.explode(F.sequence(segment_start, F.col("until") - 1, F.lit(polls.step))),
    )
    return exploded.select(
        "store_id",
        F.timestamp_seconds("poll").alias("poll_at"),
        *outcome_columns,
        *derived_columns,
    )


def _build_poll_spans(
    winner_periods: DataFrame, stores: DataFrame, polls: range
) -> DataFrame:
    """Return one row per valid store and poll span ``[opens, closes)``, with its ``label`` and ``stretches``.

    Each element of ``stretches`` is an interval ``[start, stop)`` of consecutive polls won within one winner period.
    The array is sorted with the newest message first.
    """
    span_seconds = _POLLS_PER_SPAN * polls.step

    def explode_overlapping_spans(start: Column, stop: Column) -> Column:
        first_span = start - F.pmod(
            start - polls.start % polls.step, F.lit(span_seconds)
        )
        return F.explode(F.sequence(first_span, stop - 1, F.lit(span_seconds))).alias(
            "span"
        )

    next_polls = F.transform("won", lambda poll: poll + polls.step)
    interval_bounds = F.arrays_zip(
        F.array_except("won", next_polls).alias("start"),
        F.array_except(next_polls, "won").alias("stop"),
    )
    interval = F.struct("date_ns", "message_id", "sent_at", "start", "stop").alias(
        "stretch"
    )
    intervals = winner_periods.select("*", F.inline(interval_bounds)).select(
        "store_id", interval, explode_overlapping_spans(F.col("start"), F.col("stop"))
    )
    schedule_start, schedule_end = (
        F.lit(seconds).cast("bigint") for seconds in (polls[0], polls[-1] + polls.step)
    )
    label = timeframe_label("lookback_value", "lookback_unit").alias("label")
    placeholders = (
        filter_valid_rules(stores)
        .select("store_id", label)
        .select("*", explode_overlapping_spans(schedule_start, schedule_end))
    )
    grouped = intervals.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "store_id", "span"
    )
    sorted_intervals = F.sort_array(F.collect_list("stretch"), asc=False)
    spans = grouped.agg(
        sorted_intervals.alias("stretches"), F.max("label").alias("label")
    )
    return spans.withColumns(
        {
            "opens": F.greatest("span", schedule_start),
            "closes": F.least(F.col("span") + span_seconds, schedule_end),
        }
    )
