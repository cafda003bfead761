"""Streaming jobs for keyword matches: deduplicated matches, latest per sender, window counts, episodes, deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetbell import defaults
from fleetbell.functions.keywords import find_keywords
from fleetbell.functions.times import (
    MICROS_PER_SECOND,
    decode_timestamp,
    micros_between,
    seconds_between,
)
from fleetbell.interval import Interval
from fleetbell.operators.alerts import latest_per_sender
from fleetbell.operators.conversations import notices_to_episodes, merge_episodes
from fleetbell.operators.deliveries import succeeded
from fleetbell.operators.messages import (
    filter_inbound_hits,
    deduplicate_messages,
    filter_has_handle,
    with_senders,
)
from fleetbell.sinks.tables import VersionedTable, append_new, read_appended
from fleetbell.sources.schemas import HANDLE_KEY, MESSAGE_KEY
from fleetbell.sources.tables import read_inbox
from fleetbell.storage import batch_scratch, materialize
from fleetbell.streaming.base import OrderedStreamJob, UnorderedStreamJob
from fleetbell.streaming.copies import notify_once

_MATCH_COLUMNS = [*MESSAGE_KEY, "received_at", "date_ns", "text"]
_MATCH_SCHEMA = "store_id bigint, message_id bigint, received_at timestamp, date_ns bigint, text string"
_LATEST_MATCH_SCHEMA = (
    "store_id bigint, sender string, message_id bigint, date_ns bigint, text string"
)
_WINDOW_COUNT_SCHEMA = "window_start timestamp, keyword string, messages bigint"
_DELIVERY_SCHEMA = (
    "store_id bigint, message_id bigint, received_at timestamp, delivered_at timestamp"
)
_EPISODE_SCHEMA = (
    "store_id bigint, handle_id bigint, first_at timestamp, last_at timestamp, notices bigint,"
    " last_notice struct<date_ns: bigint, message_id: bigint>"
)


class KeywordFilteredStream(OrderedStreamJob):
    """Base class for jobs that process only inbound messages containing a keyword."""

    tables = ("messages",)

    def __init__(
        self, spark: SparkSession, out_dir: str, keywords: Sequence[str]
    ) -> None:
        super().__init__(spark, out_dir)
        self._keywords = keywords

    def relevant(self, table: str, df: DataFrame) -> DataFrame:
        return filter_inbound_hits(df, self._keywords)


class MatchStream(KeywordFilteredStream):
    """Appends every match to a table exactly once, retaining deduplication state only for ``watermark_delay``."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
        watermark_delay: Interval = defaults.LOOKBACK,
    ) -> None:
        super().__init__(spark, out_dir, keywords)
        self._horizon = watermark_delay
        self._path = f"{out_dir}/matches"

    def writers(self, matches_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "matches": _build_deduplicated_writer(matches_df, self._horizon, self._path)
        }

    def result(self) -> DataFrame:
        return read_appended(self.spark, self._path, _MATCH_SCHEMA)


class LatestMatchStream(UnorderedStreamJob):
    """Maintains the latest match per store and sender, ignoring null dates. Messages may arrive in any order."""

    tables = ("messages",)
    query_name = "latest_matches"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
    ) -> None:
        super().__init__(spark, out_dir)
        self._data_dir = data_dir
        self._keywords = keywords
        self._latest = VersionedTable(
            spark, f"{out_dir}/latest_matches", _LATEST_MATCH_SCHEMA, latest_per_sender
        )

    def relevant(self, messages_df: DataFrame) -> DataFrame:
        return filter_inbound_hits(messages_df, self._keywords).filter(
            "date_ns IS NOT NULL"
        )

    def result(self) -> DataFrame:
        return self._latest.read()

    def take(self, matches_df: DataFrame) -> None:
        with batch_scratch(self.spark):
            inbox = read_inbox(self.spark, self._data_dir, matches_df)
            self._latest.merge(
                with_senders(deduplicate_messages(matches_df), inbox, "date_ns", "text")
            )


class WindowCountStream(KeywordFilteredStream):
    """Counts messages per keyword across the fleet in sliding event-time windows.

    A message is counted only if it arrives between its event time and ``max_delay`` later. This keeps bad timestamps
    from advancing the watermark, so expired windows can be evicted safely. All other matches are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
        width: Interval = defaults.LOOKBACK,
        slide: Interval = defaults.POLL_INTERVAL,
        max_delay: Interval = defaults.LOOKBACK,
    ) -> None:
        super().__init__(spark, out_dir, keywords)
        self._width = width
        self._slide = slide
        self._max_delay = max_delay
        self._counts = VersionedTable(
            spark, f"{out_dir}/window_counts", _WINDOW_COUNT_SCHEMA, _get_max_counts
        )
        self._set_aside_path = f"{out_dir}/not_on_time"

    def writers(self, matches_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = _is_on_time(self._max_delay)
        on_time_df = matches_df.filter(is_on_time).select(
            *MESSAGE_KEY,
            decode_timestamp("date_ns").alias("sent_at"),
            find_keywords("text", self._keywords).alias("keywords"),
        )
        # Add one second to the delay because Spark drops rows that fall exactly on the watermark.
        counts = (
            notify_once(
                on_time_df, Interval(self._max_delay.seconds + 1, "second"), "sent_at"
            )
            .withColumn("keyword", F.explode("keywords"))
            .groupBy(F.window("sent_at", str(self._width), str(self._slide)), "keyword")
            .count()
            .selectExpr("window.start AS window_start", "keyword", "count AS messages")
        )
        counts_writer = counts.writeStream.outputMode("update")
        return {
            "window_counts": counts_writer.foreachBatch(
                lambda batch_df, _: self._counts.merge(batch_df)
            ),
            "not_on_time": _build_deduplicated_writer(
                matches_df.filter(~is_on_time), self._max_delay, self._set_aside_path
            ),
        }

    def result(self) -> DataFrame:
        return self._counts.read()

    def set_aside(self) -> DataFrame:
        """Return the matches quarantined for a missing or future event time, or for arriving too late."""
        return read_appended(self.spark, self._set_aside_path, _MATCH_SCHEMA)


class EpisodeStream(KeywordFilteredStream):
    """Sessionizes on-time notices into episodes per store and handle, splitting on gaps longer than ``max_gap``.

    A session window emits an episode only after it closes, which is too late for an ongoing outage. Open episodes
    are therefore kept in a separate table and moved to the closed table once no on-time notice can extend them.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
        max_gap: Interval = defaults.EPISODE_GAP,
        max_delay: Interval = defaults.LOOKBACK,
    ) -> None:
        super().__init__(spark, out_dir, keywords)
        self._max_gap = max_gap
        self._max_delay = max_delay
        self.open_episodes = VersionedTable(
            spark, f"{out_dir}/open_episodes", _EPISODE_SCHEMA
        )
        self._closed_path = f"{out_dir}/closed_episodes"

    def relevant(self, table: str, df: DataFrame) -> DataFrame:
        return (
            filter_has_handle(super().relevant(table, df))
            .filter(_is_on_time(self._max_delay))
            .drop("text")
        )

    def writers(self, matches_df: DataFrame) -> dict[str, DataStreamWriter]:
        notices_df = notify_once(
            matches_df.select(*MESSAGE_KEY, "handle_id", "date_ns", "received_at"),
            self._max_delay,
        )
        return {"episodes": notices_df.writeStream.foreachBatch(self._take)}

    def result(self) -> DataFrame:
        key_columns = [*HANDLE_KEY, "first_at"]
        episodes_df = read_appended(
            self.spark, self._closed_path, _EPISODE_SCHEMA
        ).unionByName(self.open_episodes.read())
        return episodes_df.select(
            *key_columns,
            "last_at",
            "notices",
            F.col("last_notice.message_id").alias("last_message_id"),
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with batch_scratch(self.spark):
            notices_df = materialize(batch_df)
            max_received_seconds = notices_df.agg(
                F.max(F.unix_seconds("received_at"))
            ).first()[0]
            # Counts are additive, so skip replayed batches to avoid double counting.
            if (
                max_received_seconds is None
                or batch_id <= self.open_episodes.progress().get("batch_id", -1)
            ):
                return
            is_closed = (
                F.unix_seconds("last_at")
                < max_received_seconds - self._max_delay.seconds - self._max_gap.seconds
            )
            combined_df = self.open_episodes.read().unionByName(
                notices_to_episodes(notices_df)
            )
            episodes_df = materialize(merge_episodes(combined_df, self._max_gap))
            append_new(
                episodes_df.filter(is_closed),
                self._closed_path,
                [*HANDLE_KEY, "first_at"],
            )
            self.open_episodes.replace(
                episodes_df.filter(~is_closed), batch_id=batch_id
            )


class DeliveryStream(KeywordFilteredStream):
    """Joins matches to their successful webhook posts sent within ``deadline`` of arrival.

    An outer join would emit an undelivered match only after its deadline. Instead, each match is written
    immediately and updated when the inner join finds a post. Join state is evicted only after both streams
    pass a row's deadline, so either stream may lag. Spark checkpoints only the slower stream's watermark,
    so after a restart no more state is evicted until both streams have received new rows.
    """

    tables = ("messages", "delivery_attempts")

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
        deadline: Interval = defaults.LOOKBACK,
    ) -> None:
        super().__init__(spark, out_dir, keywords)
        self._deadline = deadline
        self._deliveries = VersionedTable(
            spark, f"{out_dir}/deliveries", _DELIVERY_SCHEMA, _get_earliest_deliveries
        )

    def relevant(self, table: str, df: DataFrame) -> DataFrame:
        if table == "messages":
            return super().relevant(table, df).drop("text")
        return df.filter(succeeded("http_status"))

    def writers(
        self, messages_df: DataFrame, attempts_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        matches_df = messages_df.select(*MESSAGE_KEY, "received_at")
        posts_df = attempts_df.selectExpr(
            "store_id AS post_store_id",
            "message_id AS post_message_id",
            "sent_at AS delivered_at",
        )
        join_condition = F.expr(
            "store_id = post_store_id AND message_id = post_message_id AND delivered_at >= received_at"
            f" AND delivered_at <= received_at + INTERVAL {self._deadline.seconds} SECONDS"
        )
        # Both streams are ordered. A one-second delay keeps rows that tie with the previous batch's latest timestamp.
        pending_df = matches_df.withWatermark("received_at", "1 second")
        delivered_df = pending_df.join(
            posts_df.withWatermark("delivered_at", "1 second"), join_condition
        )
        updates = matches_df.unionByName(
            delivered_df.select(*matches_df.columns, "delivered_at"),
            allowMissingColumns=True,
        )
        return {
            "deliveries": updates.writeStream.foreachBatch(
                lambda batch_df, _: self._deliveries.merge(batch_df)
            )
        }

    def result(self) -> DataFrame:
        return self._deliveries.read().withColumn(
            "wait_seconds", seconds_between("received_at", "delivered_at")
        )


def _is_on_time(max_delay: Interval) -> Column:
    delay_micros = micros_between(decode_timestamp("date_ns"), "received_at")
    return F.coalesce(
        delay_micros.between(0, max_delay.seconds * MICROS_PER_SECOND), F.lit(False)
    )


def _build_deduplicated_writer(
    messages_df: DataFrame, watermark_delay: Interval, path: str
) -> DataStreamWriter:
    return (
        notify_once(messages_df.select(*_MATCH_COLUMNS), watermark_delay)
        .writeStream.format("parquet")
        .option("path", path)
    )


def _get_max_counts(counts: DataFrame) -> DataFrame:
    """Return the maximum count per window and keyword, which is also the latest because counts only increase."""
    return counts.groupBy("window_start", "keyword").agg(
        F.max("messages").alias("messages")
    )


def _get_earliest_deliveries(updates: DataFrame) -> DataFrame:
    return updates.groupBy(*MESSAGE_KEY, "received_at").agg(
        F.min("delivered_at").alias("delivered_at")
    )
