"""Streaming alert jobs that apply either a fleet-wide rule or per-store rules to incoming messages."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetbell import defaults
from fleetbell.functions.times import cutoff_ns, to_utc_date
from fleetbell.interval import Interval
from fleetbell.operators import rules, schedules
from fleetbell.operators.alerts import exclude_notified, render_alerts
from fleetbell.operators.messages import filter_inbound_hits, with_senders
from fleetbell.operators.polls import select_winners_between
from fleetbell.sinks.ledger import Ledger
from fleetbell.sinks.outbox import AlertOutbox, Webhook
from fleetbell.sinks.tables import VersionedTable, append_new, read_appended
from fleetbell.sinks.transports import Transport
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.sources.tables import Inbox, read_inbox, read_table
from fleetbell.storage import batch_scratch, materialize
from fleetbell.streaming.base import OrderedStreamJob

_CANDIDATE_SCHEMA = "store_id bigint, message_id bigint, sender string, date_ns bigint, received_at timestamp, text string"
_POLL_RECORD_SCHEMA = (
    "store_id bigint, poll_at timestamp, found bigint, sent_ids array<bigint>, already_notified_ids array<bigint>,"
    " summary string"
)


class PollingStream(OrderedStreamJob):
    """Base job that polls at every multiple of ``period`` and alerts once for each message a poll selects.

    A poll is deferred until all messages received before it are known to have arrived, as signaled by a later
    message or by :meth:`advance`. Results are therefore independent of batch sizes and restarts. Ranking each batch
    in isolation would let an older, late-arriving message alert after a newer one, so matches still visible to a later
    poll are kept in a state table. Links, chats and handles are reloaded from ``data_dir`` for every batch. Without a
    ``transport``, alerts stay queued in the outbox.
    """

    tables = ("messages",)

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        webhook: Webhook,
        transport: Transport | None,
        period: Interval,
    ) -> None:
        super().__init__(spark, out_dir)
        self._data_dir = data_dir
        self._transport = transport
        self._period = period
        self.candidates = VersionedTable(
            spark, f"{out_dir}/candidates", _CANDIDATE_SCHEMA
        )
        self.ledger = Ledger(spark, out_dir)
        self.outbox = AlertOutbox(spark, out_dir, webhook)

    def relevant(self, table: str, df: DataFrame) -> DataFrame:
        """Return the matching messages plus the latest message of any kind, which advances the watermark."""
        latest = (
            df.select(*MESSAGE_KEY, "received_at")
            .orderBy(F.desc("received_at"))
            .limit(1)
        )
        return self._matches(df).unionByName(latest, allowMissingColumns=True)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "alerts": messages.writeStream.foreachBatch(
                lambda batch, _: self._take(batch)
            )
        }

    def advance(self, watermark: datetime) -> None:
        """Run the polls up to ``watermark`` even if no new data has arrived, and deliver pending alerts."""
        self._poll_until(int(watermark.timestamp()))
        self.outbox.deliver(self._transport)

    def finish(self) -> None:
        """Run the first poll after the last message. Any late data preceding that poll will miss it."""
        if (watermark := self.candidates.progress().get("clock")) is not None:
            self._poll_until(watermark + self._period.seconds)
            self.outbox.deliver(self._transport)

    def _take(self, messages: DataFrame) -> None:
        """Add a micro-batch's matches to the state table, evict expired candidates, and run the polls now due."""
        latest = messages.agg(F.max(F.unix_seconds("received_at"))).first()[0]
        if latest is None:
            return
        watermark = max(latest, self.candidates.progress().get("clock", latest))
        with batch_scratch(self.spark):
            inbox = read_inbox(
                self.spark, self._data_dir, messages.filter("text IS NOT NULL")
            )
            candidates = self.candidates.read().unionByName(self._with_senders(inbox))
            if (next_poll := self.ledger.next_poll(self._period)) is not None:
                candidates = self._still_visible(
                    candidates, F.timestamp_seconds(F.lit(next_poll))
                )
            self.candidates.replace(candidates, clock=watermark)
        self._poll_until(watermark)
        self.outbox.deliver(self._transport)

    def _with_senders(self, inbox: Inbox) -> DataFrame:
        matches = inbox.messages.dropDuplicates(MESSAGE_KEY)
        return with_senders(matches, inbox, "date_ns", "received_at", "text").drop(
            "chat_id"
        )

    def _poll_until(self, watermark: int) -> None:
        first_poll, last_poll = self._due_polls(
            self.ledger.next_poll(self._period), self._period.floor(watermark)
        )
        if first_poll is None or first_poll <= last_poll:
            with batch_scratch(self.spark):
                self.outbox.store_and_mark(
                    self._alerts(first_poll, last_poll), self.ledger, last_poll
                )

    def _due_polls(
        self, first_poll: int | None, last_poll: int
    ) -> tuple[int | None, int]:
        """Clamp a range of runnable polls to the schedule, returning the first and last in Unix seconds."""
        return first_poll, last_poll

    @abstractmethod
    def _matches(self, messages: DataFrame) -> DataFrame:
        """Return the messages that are eligible to trigger an alert."""

    @abstractmethod
    def _still_visible(self, candidates: DataFrame, next_poll: Column) -> DataFrame:
        """Return the candidates still visible to polls at or after ``next_poll``."""

    @abstractmethod
    def _alerts(self, first_poll: int | None, last_poll: int) -> DataFrame:
        """Run the polls in a range and return their new alerts with a ``body`` column."""


class AlertStream(PollingStream):
    """Alert job that applies one fleet-wide rule and posts to a single webhook."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        *,
        webhook_url: str | None = None,
        transport: Transport | None = None,
        keywords: Sequence[str] = defaults.OUTAGE_KEYWORDS,
        lookback: Interval = defaults.LOOKBACK,
        period: Interval = defaults.POLL_INTERVAL,
        zone: str = defaults.DISPLAY_TIMEZONE,
    ) -> None:
        super().__init__(spark, data_dir, out_dir, webhook_url, transport, period)
        self._keywords = keywords
        self._lookback = lookback
        self._zone = zone

    def result(self) -> DataFrame:
        return self.outbox.items("sender string, poll_at timestamp")

    def _matches(self, messages: DataFrame) -> DataFrame:
        return filter_inbound_hits(messages, self._keywords)

    def _still_visible(self, candidates: DataFrame, next_poll: Column) -> DataFrame:
        return candidates.filter(
            F.col("date_ns") >= cutoff_ns(next_poll, self._lookback)
        )

    def _alerts(self, first_poll: int | None, last_poll: int) -> DataFrame:
        winners = select_winners_between(
            self.candidates.read(), self._period, self._lookback, first_poll, last_poll
        )
        return render_alerts(exclude_notified(winners, self.ledger.read()), self._zone)


class PerStoreAlertStream(PollingStream):
    """Alert job that uses each store's keywords, lookback, time zone and webhook, and records every poll per store.

    The schedule starts at ``first_poll`` and ends at ``last_poll``, if given. Stores with an invalid rule
    are skipped. The rules are read when the job is constructed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        *,
        first_poll: datetime,
        last_poll: datetime | None = None,
        transport: Transport | None = None,
        period: Interval = defaults.POLL_INTERVAL,
    ) -> None:
        self.stores = read_table(spark, data_dir, "stores")
        super().__init__(spark, data_dir, out_dir, self.stores, transport, period)
        self._first_poll = first_poll
        self._last_poll = last_poll
        self._records_path = f"{out_dir}/poll_records"

    def result(self) -> DataFrame:
        return read_appended(self.spark, self._records_path, _POLL_RECORD_SCHEMA).drop(
            "poll_day"
        )

    def _due_polls(self, first_poll: int | None, last_poll: int) -> tuple[int, int]:
        schedule_start = -self._period.floor(-int(self._first_poll.timestamp()))
        schedule_end = (
            self._period.floor(int(self._last_poll.timestamp()))
            if self._last_poll
            else last_poll
        )
        return max(first_poll or schedule_start, schedule_start), min(
            last_poll, schedule_end
        )

    def _matches(self, messages: DataFrame) -> DataFrame:
        return rules.match_store_keywords(messages, self.stores)

    def _still_visible(self, candidates: DataFrame, next_poll: Column) -> DataFrame:
        return schedules.with_expiry(candidates, self.stores).filter(
            F.col("expiry") >= F.unix_seconds(next_poll)
        )

    def _alerts(self, first_poll: int, last_poll: int) -> DataFrame:
        polls = range(first_poll, last_poll + 1, self._period.seconds)
        winner_periods = materialize(
            schedules.compute_winner_periods(
                self.candidates.read(), self.stores, self.ledger.read(), polls
            )
        )
        records = schedules.poll_records(winner_periods, self.stores, polls).withColumn(
            "poll_day", to_utc_date("poll_at")
        )
        first_poll_at = F.timestamp_seconds(F.lit(first_poll))
        dedup_scope = (F.col("poll_day") >= to_utc_date(first_poll_at)) & (
            F.col("poll_at") >= first_poll_at
        )
        key = ["store_id", "poll_at"]
        append_new(
            records,
            self._records_path,
            key,
            by_day="poll_day",
            scope=dedup_scope,
            balanced=True,
        )

        new_winners = winner_periods.filter("sent_at IS NOT NULL").select(
            *MESSAGE_KEY, "sender", "date_ns", "text"
        )
        alerts = render_alerts(
            rules.with_store_zone(new_winners, self.stores, defaults.DISPLAY_TIMEZONE),
            F.col("zone"),
        )
        return alerts.select(*MESSAGE_KEY, "sender", "message_date", "body", "date_ns")
