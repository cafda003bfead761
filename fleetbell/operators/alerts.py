"""Select the alerts due in a single poll from recent keyword matches.

Step order matters. Messages are filtered, then ranked, and only then checked against the ledger,
so a newer message without a keyword does not suppress a match, and an older match is not sent
just because the latest one was already notified.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.rendering import (
    format_alert,
    format_sender,
    format_summary_line,
)
from fleetbell.functions.times import decode_timestamp, local_time
from fleetbell.interval import Interval
from fleetbell.operators.joins import bloom_prefilter_if_large
from fleetbell.operators.messages import find_matches, with_senders, filter_by_lookback
from fleetbell.operators.ordered import first_row_per_group
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.sources.tables import Inbox


def get_poll_candidates(
    inbox: Inbox,
    keywords: Sequence[str],
    lookback: Interval,
    as_of: datetime,
    *extra_cols: str
) -> DataFrame:
    """Return the matches visible to a poll at ``as_of``, with their senders and any ``extra_cols``."""
    matches = find_matches(
        filter_by_lookback(inbox.messages, lookback, as_of), keywords
    )
    return with_senders(matches, inbox, "service", "date_ns", "text", *extra_cols)


def latest_per_sender(candidates: DataFrame) -> DataFrame:
    """Return the latest candidate per store and sender, breaking ties by highest message id.

    Senders are compared without normalization, and all unknown senders in a store form one group.
    """
    return first_row_per_group(
        candidates, ["store_id", "sender"], F.desc("date_ns"), F.desc("message_id")
    )


def deduplicate_alerts(latest_matches: DataFrame) -> DataFrame:
    """Keep one row per message, choosing the sender that sorts first (nulls first)."""
    return first_row_per_group(latest_matches, MESSAGE_KEY, F.asc_nulls_first("sender"))


def exclude_notified(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose message is not in the ledger, prefiltering a large ledger to minimize the shuffle."""
    return messages.join(
        bloom_prefilter_if_large(ledger, messages, MESSAGE_KEY).distinct(),
        MESSAGE_KEY,
        "left_anti",
    )


def already_notified(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose message is in the ledger."""
    return messages.join(
        bloom_prefilter_if_large(ledger, messages, MESSAGE_KEY).distinct(),
        MESSAGE_KEY,
        "left_semi",
    )


def get_due_alerts(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each sender's latest match, deduplicated by message and excluding those already notified."""
    return exclude_notified(deduplicate_alerts(latest_per_sender(candidates)), ledger)


def render_alerts(alerts: DataFrame, time_zone: str | Column) -> DataFrame:
    """Add ``message_date`` in ``time_zone``, ``shown_sender`` and the notification's ``body``."""
    formatted = alerts.withColumns(
        {
            "message_date": local_time(decode_timestamp("date_ns"), time_zone),
            "shown_sender": format_sender("sender"),
        }
    )
    return formatted.withColumn(
        "body", format_alert("message_date", "shown_sender", "text")
    )


def get_poll_outcomes(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``senders_won`` and the ``outcome`` ('sent', 'already_notified' or 'skipped') per candidate message."""
    candidate_rows = candidates.select(*MESSAGE_KEY, F.lit(0).alias("won"))
    latest = latest_per_sender(candidates).select(*MESSAGE_KEY, F.lit(1).alias("won"))
    counts = (
        candidate_rows.unionByName(latest)
        .groupBy(*MESSAGE_KEY)
        .agg(F.sum("won").cast("int").alias("senders_won"))
    )
    notified = (
        bloom_prefilter_if_large(ledger, candidates, MESSAGE_KEY)
        .distinct()
        .withColumn("notified", F.lit(True))
    )
    flagged = counts.join(notified, MESSAGE_KEY, "left")
    outcome = (
        F.when(F.col("senders_won") == 0, "skipped")
        .when(F.col("notified"), "already_notified")
        .otherwise("sent")
    )
    return flagged.select(*MESSAGE_KEY, "senders_won", outcome.alias("outcome"))


def summarize_poll_matches(latest_matches: DataFrame, lookback: Interval) -> DataFrame:
    """Return one summary row for the poll, even with no matches. Previously notified matches are counted too."""
    counts = latest_matches.agg(F.count("*").alias("found"))
    return counts.withColumns(
        {
            "any_found": F.col("found") > 0,
            "summary": format_summary_line("found", str(lookback)),
        }
    )


def summarize_matches_by_store(
    latest_matches: DataFrame, stores: DataFrame, lookback: Interval
) -> DataFrame:
    """Return the match count and summary line for each store, including stores with no matches."""
    joined = stores.select("store_id").join(
        latest_matches.groupBy("store_id").count(), "store_id", "left"
    )
    counts = joined.select("store_id", F.coalesce("count", F.lit(0)).alias("found"))
    return counts.withColumn("summary", format_summary_line("found", str(lookback)))
