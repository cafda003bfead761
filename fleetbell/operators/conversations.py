"""Operations on ordered message sequences, per chat or per correspondent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.columns import integer_divide
from fleetbell.functions.keywords import contains_any
from fleetbell.functions.times import (
    NANOS_PER_SECOND,
    decode_timestamp,
    floor_time,
    seconds_between,
)
from fleetbell.interval import Interval
from fleetbell.operators.joins import bloom_prefilter
from fleetbell.operators.messages import (
    deduplicate_links,
    filter_inbound_hits,
    is_match,
    deduplicate_messages,
    filter_has_handle,
)
from fleetbell.operators.ordered import NearestNonNull, with_window_measures
from fleetbell.sources.schemas import CHAT_KEY, HANDLE_KEY, LINK_KEY, MESSAGE_KEY
from fleetbell.storage import materialize

_MESSAGE_ORDER = ["date_ns", "message_id"]


def get_message_context(
    messages: DataFrame, links: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return the previous and next message's id and text for every dated match, in each chat it is linked to.

    Conversations are sorted without the text column. Text is joined back for the neighbouring messages only.
    """
    dated = messages.filter("date_ns IS NOT NULL").select(
        *MESSAGE_KEY, "date_ns", is_match(keywords).alias("is_match")
    )
    conversations = with_window_measures(
        deduplicate_messages(dated).join(deduplicate_links(links), MESSAGE_KEY),
        CHAT_KEY,
        _MESSAGE_ORDER,
        previous_id=NearestNonNull("message_id"),
        next_id=NearestNonNull("message_id", later=True),
    )
    context = materialize(
        conversations.filter("is_match").select(*LINK_KEY, "previous_id", "next_id")
    )
    neighbours = context.select(
        "store_id", F.explode(F.array("previous_id", "next_id")).alias("message_id")
    )
    texts = deduplicate_messages(
        bloom_prefilter(messages.select(*MESSAGE_KEY, "text"), neighbours, MESSAGE_KEY)
    )
    for side in ("previous", "next"):
        context = context.join(
            texts.toDF("store_id", f"{side}_id", f"{side}_text"),
            ["store_id", f"{side}_id"],
            "left",
        )
    return context.select(
        *LINK_KEY, "previous_id", "previous_text", "next_id", "next_text"
    )


def pair_with_all_clear(
    messages: DataFrame, keywords: Sequence[str], all_clear: str, max_delay: Interval
) -> DataFrame:
    """Pair each notice with the same correspondent's next all-clear, if it arrived within ``max_delay``."""
    relevant = filter_has_handle(
        filter_inbound_hits(messages, [*keywords, all_clear])
    ).filter("date_ns IS NOT NULL")
    events = relevant.select(
        *HANDLE_KEY,
        *_MESSAGE_ORDER,
        contains_any("text", [all_clear]).alias("is_all_clear"),
    )
    next_all_clear = NearestNonNull(
        F.when(F.col("is_all_clear"), F.struct(*_MESSAGE_ORDER)), later=True
    )
    notices = with_window_measures(
        events.distinct(), HANDLE_KEY, _MESSAGE_ORDER, clear=next_all_clear
    ).filter("NOT is_all_clear")
    elapsed_ns = F.try_subtract("clear.date_ns", "date_ns")
    within_max_delay = elapsed_ns <= max_delay.seconds * NANOS_PER_SECOND
    return notices.select(
        *MESSAGE_KEY,
        "handle_id",
        F.when(within_max_delay, F.col("clear.message_id")).alias("cleared_by"),
        F.when(within_max_delay, integer_divide(elapsed_ns, NANOS_PER_SECOND)).alias(
            "outage_seconds"
        ),
    )


def notices_to_episodes(notices: DataFrame) -> DataFrame:
    """Convert each notice to a single-notice episode, as input for :func:`merge_episodes`."""
    sent_at = decode_timestamp("date_ns")
    return notices.select(
        *HANDLE_KEY,
        sent_at.alias("first_at"),
        sent_at.alias("last_at"),
        F.lit(1).cast("bigint").alias("notices"),
        F.struct(*_MESSAGE_ORDER).alias("last_notice"),
    )


def merge_episodes(episodes: DataFrame, max_gap: Interval) -> DataFrame:
    """Merge a correspondent's episodes that overlap or are at most ``max_gap`` apart (sessionization).

    Episodes that start in the same ``max_gap``-wide time bucket always merge. They are pre-aggregated,
    so the window processes one row per bucket regardless of a correspondent's message volume.
    """

    def aggregate_by(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy(*HANDLE_KEY, group_col).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("notices").alias("notices"),
            F.max("last_notice").alias("last_notice"),
        )

    buckets = aggregate_by(
        episodes.withColumn("cell", floor_time("first_at", max(max_gap.seconds, 1))),
        "cell",
    )
    window = Window.partitionBy(*HANDLE_KEY).orderBy("cell")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "opens", seconds_between(previous_end, "first_at") > max_gap.seconds
    )
    return aggregate_by(
        flagged.withColumn("episode", F.count_if("opens").over(window)), "episode"
    ).drop("episode")
