"""Outbox pattern: persist notifications before posting them, so a failed post never loses an alert."""

import uuid
from collections import deque
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetbell import storage
from fleetbell.functions.rendering import build_json_payload
from fleetbell.operators.deliveries import succeeded
from fleetbell.operators.joins import lookup_join, salted_lookup_join
from fleetbell.sinks.ledger import Ledger
from fleetbell.sinks.posting import PostingRound, RoundMetrics
from fleetbell.sinks.tables import VersionedTable, read_appended
from fleetbell.sinks.transports import Transport
from fleetbell.sources.schemas import SCHEMAS

MAX_TRIES = 3
MAX_ITEMS_PER_ROUND = 2_000
MAX_SECONDS_PER_ROUND = 10.0

# monotonically_increasing_id() stores the row number within each partition in the lower 33 bits.
_IDS_PER_TASK = 1 << 33

# A single URL for all items, a lookup table of ``store_id`` and ``webhook_url``, or None if not yet configured.
Webhook = str | DataFrame | None


def require_webhook(url: str | None) -> None:
    """Fail fast on a missing webhook URL, before the job marks undeliverable messages as notified."""
    if not url:
        raise ValueError("a webhook URL is required")


class Outbox:
    """Manages the ``outbox``, ``receipts`` and ``pending`` tables in a directory.

    ``key`` is the DDL for an item's key columns, such as ``"run_id bigint"``, and ``routing_columns`` declares
    any others needed to post it. Each item is stored once and retried, across runs if necessary, until it has
    a success receipt. Items are always posted to the current run's ``webhook``, so correcting a bad URL also
    applies to pending items.

    Items and receipts are partitioned by *epoch*. Each delivery closes the epoch by saving the undelivered
    items to ``pending``, so the next one reads only that table and its own partitions, not the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        webhook: Webhook,
        *routing_columns: str,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._webhook = webhook
        self._key_columns = key
        self._key = StructType.fromDDL(key).names
        self._queue_columns = ", ".join([key, *routing_columns, "payload string"])
        self._receipt_schema = StructType.fromDDL(
            f"{key}, try_no int, http_status int, sent_at timestamp"
        )
        self._pending = VersionedTable(
            spark, f"{folder}/pending", f"{self._queue_columns}, tries int"
        )

    def store(self, items_df: DataFrame, write_id: str | None = None) -> DataFrame:
        """Append new items with their webhook URL and a JSON payload built from ``body``.

        Returns all items stored under ``write_id``, which by default are only those written by this call.
        """
        write_id = write_id or uuid.uuid4().hex
        path = self._current("outbox")
        outbox_df = self._addressed(items_df).withColumns(
            {"payload": build_json_payload("body"), "write_id": F.lit(write_id)}
        )
        if storage.exists(self._spark, dedup_path := self._where_repeats_may_lie()):
            existing_keys_df = read_appended(
                self._spark, dedup_path, self._key_columns
            ).select(*self._key)
            outbox_df = lookup_join(outbox_df, existing_keys_df, self._key, "left_anti")
        outbox_df.write.mode("append").parquet(path)
        return (
            read_appended(self._spark, path, outbox_df.schema)
            .where(F.col("write_id") == write_id)
            .select(*items_df.columns)
        )

    def items(self, *columns: str) -> DataFrame:
        """Read every stored item's key and the given DDL ``columns``, such as ``"payload string"``."""
        schema = ", ".join([self._key_columns, *columns])
        return read_appended(self._spark, f"{self._folder}/outbox", schema).drop(
            "epoch"
        )

    def receipts(self) -> DataFrame:
        """Return one row per delivery attempt: the item's key, ``try_no``, ``http_status`` and ``sent_at``."""
        return read_appended(
            self._spark, f"{self._folder}/receipts", self._receipt_schema
        ).drop("epoch")

    def states(self, *columns: str) -> DataFrame:
        """Return :meth:`items` with ``tries`` and ``state``: 'delivered', 'no_webhook', 'failed' or 'waiting'."""
        state = (
            F.when(F.col("delivered"), "delivered")
            .when(F.coalesce("webhook_url", F.lit("")) == "", "no_webhook")
            .when(F.isnotnull("last_try"), "failed")
            .otherwise("waiting")
        )
        joined_df = self._with_outcomes(
            self._addressed(self.items(*columns)), self.receipts()
        )
        states_df = joined_df.withColumns(
            {"tries": F.coalesce("last_try", F.lit(0)), "state": state}
        )
        return states_df.drop("last_try", "delivered")

    def deliver(
        self,
        transport: Transport | None,
        max_tries: int = MAX_TRIES,
        connections: int | None = None,
        round_items: int = MAX_ITEMS_PER_ROUND,
        round_seconds: float = MAX_SECONDS_PER_ROUND,
    ) -> None:
        """Post each undelivered item up to ``max_tries`` times, recording a receipt for every attempt.

        ``connections`` tasks (default: one per core) post in rounds limited to ``round_items`` per task and about
        ``round_seconds``. Receipts are committed after every round, so a crash replays at most one round. If an
        item from an earlier run fails again, the rest of that webhook's backlog is skipped for this run.
        If ``transport`` is None, the items remain pending.

        The queue is paginated once. A round reads one page plus any deferred items, never the whole outbox.
        """
        if transport is None:
            return
        if storage.exists(self._spark, self._current("receipts")):
            self._end_epoch()
        sc = self._spark.sparkContext
        schema = self._receipt_schema
        receipts_path = self._current("receipts")
        connections = connections or sc.defaultParallelism
        limits = (max_tries, round_items, round_seconds)
        queued_dfs = []
        failing_webhooks_df = None
        needs_next_page = True
        all_delivered = True
        deferred_table = storage.ScratchTable()
        failing_webhooks_table = storage.ScratchTable()
        with storage.batch_scratch(self._spark):
            due_df = self._due()
            page_paths = self._write_pages(due_df, connections, round_items)
            while page_paths or queued_dfs:
                if page_paths and needs_next_page:
                    queued_dfs.append(
                        self._spark.read.schema(due_df.schema).parquet(
                            page_paths.popleft()
                        )
                    )
                queue_df = _exclude_failing_webhooks(
                    reduce(DataFrame.unionByName, queued_dfs), failing_webhooks_df
                )
                metrics = RoundMetrics(
                    *(sc.accumulator(0) for _ in RoundMetrics._fields)
                )
                posting_round = PostingRound(
                    transport, self._key, to_arrow_schema(schema), *limits, metrics
                )
                receipts_df = storage.materialize(
                    self._in_posting_order(queue_df, connections).mapInArrow(
                        posting_round, schema
                    )
                )
                receipts_df.write.mode("append").parquet(receipts_path)

                all_delivered &= not metrics.undelivered.value
                if metrics.refusing.value:
                    failing_webhooks_df = failing_webhooks_table.replace(
                        self._refusing(queue_df, receipts_df, failing_webhooks_df)
                    )
                queued_dfs = (
                    [deferred_table.replace(self._untried(queue_df, receipts_df))]
                    if metrics.postponed.value
                    else []
                )
                # Backpressure: hold the next page until slow webhooks need it, unless a faster one would sit idle.
                needs_next_page = (
                    metrics.postponed.value < connections * round_items
                    or metrics.caught_up.value > 0
                )
        self._end_epoch(all_delivered)

    def _write_pages(
        self, items_df: DataFrame, connections: int, round_items: int
    ) -> deque[str]:
        """Write pages of ``round_items`` per posting task to scratch storage and return their paths in posting order."""
        path = storage.new_scratch_path(self._spark)
        page = F.floor(F.monotonically_increasing_id() % _IDS_PER_TASK / round_items)
        self._in_posting_order(items_df, connections).withColumn(
            "page", page
        ).write.partitionBy("page").parquet(path)
        page_paths = (f"{path}/page={page_no}" for page_no in count())
        return deque(
            takewhile(
                lambda page_path: storage.exists(self._spark, page_path), page_paths
            )
        )

    def _untried(self, queue_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
        """Return the queued items that have a webhook URL but were not attempted in this round."""
        attempted_keys_df = receipts_df.select(*self._key).hint("shuffle_hash")
        return lookup_join(
            queue_df.where("webhook_url IS NOT NULL"),
            attempted_keys_df,
            self._key,
            "left_anti",
        )

    def _refusing(
        self,
        queue_df: DataFrame,
        receipts_df: DataFrame,
        known_failing_df: DataFrame | None,
    ) -> DataFrame:
        """Return the webhooks where a backlog item failed again in this round, plus those in ``known_failing_df``."""
        failed_keys_df = (
            self._outcomes(receipts_df)
            .where("delivered IS NOT TRUE")
            .select(*self._key)
            .hint("shuffle_hash")
        )
        failing_df = lookup_join(
            queue_df.where("backlog"), failed_keys_df, self._key, "left_semi"
        ).select("webhook_url", "backlog")
        return (
            failing_df
            if known_failing_df is None
            else failing_df.union(known_failing_df)
        ).distinct()

    def _epoch(self) -> int:
        return self._pending.progress().get("epoch", 0)

    def _current(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}/epoch={self._epoch()}"

    def _where_repeats_may_lie(self) -> str:
        return f"{self._folder}/outbox"

    def _end_epoch(self, all_delivered: bool = False) -> None:
        if all_delivered:
            self._pending.clear(epoch=self._epoch() + 1)
        else:
            undelivered_df = self._undelivered().withColumn(
                "tries", F.coalesce("last_try", "tries")
            )
            self._pending.replace(undelivered_df, epoch=self._epoch() + 1)

    def _outcomes(self, receipts_df: DataFrame) -> DataFrame:
        is_delivered = F.bool_or(succeeded("http_status"))
        return receipts_df.groupBy(*self._key).agg(
            F.max("try_no").alias("last_try"), is_delivered.alias("delivered")
        )

    def _with_outcomes(self, items_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: receipts grow with every item posted, but compress so well that Spark would broadcast them.
        return items_df.join(
            self._outcomes(receipts_df).hint("merge"), self._key, "left"
        )

    def _undelivered(self) -> DataFrame:
        """Return items without a success receipt, with ``tries`` from earlier epochs and ``last_try`` from this one."""
        new_items_df = read_appended(
            self._spark, self._current("outbox"), self._queue_columns
        ).withColumn("tries", F.lit(0))
        receipts_df = read_appended(
            self._spark, self._current("receipts"), self._receipt_schema
        )
        return self._with_outcomes(
            self._pending.read().unionByName(new_items_df), receipts_df
        ).where("delivered IS NOT TRUE")

    def _due(self) -> DataFrame:
        """Return undelivered items with the current run's webhook URLs, converting empty URLs to null."""
        derived_columns = {
            "webhook_url": F.nullif("webhook_url", F.lit("")),
            "backlog": F.col("tries") > 0,
        }
        return self._addressed(
            self._undelivered().drop("last_try", "delivered")
        ).withColumns(derived_columns)

    def _addressed(self, items_df: DataFrame) -> DataFrame:
        if isinstance(self._webhook, DataFrame):
            webhooks_df = self._webhook.select("store_id", "webhook_url")
            return salted_lookup_join(
                items_df.drop("webhook_url"),
                webhooks_df,
                ["store_id"],
                salt_by=self._key[-1],
            )
        return items_df.withColumn("webhook_url", F.lit(self._webhook).cast("string"))

    def _in_posting_order(self, items_df: DataFrame, connections: int) -> DataFrame:
        return items_df.repartition(connections, *self._key).sortWithinPartitions(
            "tries"
        )


class AlertOutbox(Outbox):
    """Outbox for the alert jobs in ``out_dir``. Posts each store's alerts newest first.

    Alerts for per-store webhooks are stored separately, so a job with a shared webhook never posts them.
    """

    def __init__(self, spark: SparkSession, out_dir: str, webhook: Webhook) -> None:
        self._name = "store_alerts" if isinstance(webhook, DataFrame) else "alerts"
        super().__init__(
            spark,
            f"{out_dir}/{self._name}",
            SCHEMAS["ledger"],
            webhook,
            "date_ns bigint",
        )

    def store_and_mark(
        self, alerts_df: DataFrame, ledger: Ledger, last_poll: float
    ) -> DataFrame:
        """Store alerts for polls through ``last_poll`` (Unix seconds), add them to the ledger, and return the new ones.

        Write IDs come from a counter in the ledger. If the job crashes between the two steps, the next write
        reuses the same ID and therefore also marks the alerts stored by the interrupted write.
        """
        counter_key = f"{self._name}_writes"
        progress = ledger.progress()
        write_no = progress.get(counter_key, 0) + 1
        stored_df = self.store(alerts_df, str(write_no))
        ledger.append(
            stored_df,
            last_poll=int(max(last_poll, progress.get("last_poll", 0))),
            **{counter_key: write_no},
        )
        return stored_df

    def _where_repeats_may_lie(self) -> str:
        """Limit deduplication to the current epoch's path, since the ledger already filters out earlier alerts."""
        return self._current("outbox")

    def _in_posting_order(self, items_df: DataFrame, connections: int) -> DataFrame:
        # In-order delivery requires sequential posts, so each store is assigned to one task. Stores within a
        # task are interleaved round-robin, so one long queue cannot starve the others.
        queue_position = F.row_number().over(
            Window.partitionBy("store_id").orderBy(
                F.desc("date_ns"), F.desc("message_id")
            )
        )
        return (
            items_df.repartition(connections, "store_id")
            .withColumn("turn", queue_position)
            .sortWithinPartitions("turn", "tries")
        )


class DigestOutbox(Outbox):
    """Outbox for the digest jobs in ``out_dir``: one item per run, stored separately for per-store webhooks."""

    def __init__(self, spark: SparkSession, out_dir: str, webhook: Webhook) -> None:
        name = "store_digests" if isinstance(webhook, DataFrame) else "digests"
        super().__init__(
            spark, f"{out_dir}/{name}", "run_id bigint", webhook, "store_id bigint"
        )


def _exclude_failing_webhooks(
    queue_df: DataFrame, failing_df: DataFrame | None
) -> DataFrame:
    # Use a shuffle hash join: a broadcast would send the same webhooks through the driver in every round.
    return (
        queue_df
        if failing_df is None
        else lookup_join(
            queue_df, failing_df.hint("shuffle_hash"), failing_df.columns, "left_anti"
        )
    )
