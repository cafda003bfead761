"""Base classes for streaming jobs: input sources, query startup and historical backfill."""

import uuid
from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetbell import storage
from fleetbell.interval import Interval
from fleetbell.operators.batches import (
    filter_time_range,
    split_time_ranges_by_size,
    estimate_row_sizes,
)
from fleetbell.session import preferring
from fleetbell.sinks.tables import CommitLog
from fleetbell.sources.schemas import SCHEMAS
from fleetbell.sources.tables import for_each_validated_batch, read_arrivals, read_table

# The column that defines arrival order for each table.
ARRIVAL_TIME_COLUMNS = {
    "messages": "received_at",
    "delivery_attempts": "sent_at",
    "command_runs": "started_at",
}
BATCH_BYTES_PER_CORE = 256 << 20

# Keep state in RocksDB on executor disks rather than on the heap, and checkpoint only the changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that reads files arriving in any order in ``arrivals_dir/NAME.parquet/`` for each of its ``tables``.

    Checkpoints and output tables are stored under ``out_dir``, so a new instance on that directory resumes the job.
    """

    tables: tuple[str, ...]

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self.out_dir = out_dir

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers keyed by query name, given one input stream per table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def finish(self) -> None:
        """Flush any buffered output once the input has ended. Does nothing by default."""

    def start(
        self, arrivals_dir: str, every: Interval | None = None
    ) -> list[StreamingQuery]:
        """Poll for new files at the ``every`` interval until stopped; by default, process available files and stop."""
        streams = (
            read_arrivals(self.spark, arrivals_dir, name) for name in self.tables
        )
        return self._launch(self.writers(*streams), "checkpoints", every)

    def drain(self, arrivals_dir: str) -> None:
        """Process the files added since the last run, blocking until done."""
        _await_termination(self.start(arrivals_dir))

    def backfill(self, data_dir: str, batch_bytes: int | None = None) -> None:
        """Backfill from stored tables in batches of about ``batch_bytes``. Later calls process only new data.

        The tables are streamed in place, using a separate checkpoint.
        """
        max_batch_bytes = batch_bytes or self._standard_batch_bytes()
        history_streams = (
            read_arrivals(self.spark, data_dir, name, max_batch_bytes)
            for name in self.tables
        )
        _await_termination(
            self._launch(self.writers(*history_streams), "checkpoints/history")
        )

    def _standard_batch_bytes(self) -> int:
        return BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _launch(
        self,
        writers: dict[str, DataStreamWriter],
        checkpoint_subdir: str,
        every: Interval | None = None,
    ) -> list[StreamingQuery]:
        trigger = {"processingTime": str(every)} if every else {"availableNow": True}
        conf = dict(_STATE_STORE_CONF)
        if storage.is_local_mode(self.spark):
            # State is committed per partition in every batch, so the default of 200 is too slow in local mode.
            conf["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        with preferring(self.spark, conf):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.out_dir}/{checkpoint_subdir}/{name}"
                )
                for name, writer in writers.items()
            ]


class UnorderedStreamJob(StreamJob):
    """A single-table job that accepts rows in any order and processes each micro-batch directly."""

    query_name: str

    @abstractmethod
    def relevant(self, df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs from a streaming or batch DataFrame."""

    @abstractmethod
    def take(self, df: DataFrame) -> None:
        """Process a batch's :meth:`relevant` rows and write the results. Must be idempotent, as batches can replay."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.query_name: self.relevant(stream_df).writeStream.foreachBatch(
                lambda batch_df, _: self.take(batch_df)
            )
        }

    def start(
        self, arrivals_dir: str, every: Interval | None = None
    ) -> list[StreamingQuery]:
        if not every:
            return super().start(arrivals_dir)
        (table,) = self.tables
        stream_df = read_arrivals(self.spark, arrivals_dir, table)
        writer = for_each_validated_batch(
            stream_df, table, lambda batch_df: self.take(self.relevant(batch_df))
        )
        return self._launch({self.query_name: writer}, "checkpoints", every)


class OrderedStreamJob(StreamJob):
    """A job that requires rows to be ordered by ``ARRIVAL_TIME_COLUMNS`` across batches.

    Backfill and live data both pass through a staging step (``intake``) that filters to the few :meth:`relevant` rows,
    deduplicates them with a batch aggregation and writes each batch atomically. The job's queries read only staged
    data. Stateful operators have no map-side combine, so all duplicates of a hot key would otherwise go to one task.
    """

    @abstractmethod
    def relevant(self, table: str, df: DataFrame) -> DataFrame:
        """Filter a table to the rows the job needs."""

    def start(
        self, arrivals_dir: str, every: Interval | None = None
    ) -> list[StreamingQuery]:
        def build_staging_writer(table: str) -> DataStreamWriter:
            def stage_batch(batch_df: DataFrame, *_: int) -> None:
                self._publish(table, self.relevant(table, batch_df))

            stream_df = read_arrivals(self.spark, arrivals_dir, table)
            return (
                for_each_validated_batch(stream_df, table, stage_batch)
                if every
                else stream_df.writeStream.foreachBatch(stage_batch)
            )

        staging_queries = self._launch(
            {name: build_staging_writer(name) for name in self.tables},
            "checkpoints/intake",
            every,
        )
        if not every:
            _await_termination(staging_queries)
        return staging_queries + self._start_on_intake(every)

    def backfill(self, data_dir: str, batch_bytes: int | None = None) -> None:
        """Backfill from stored tables in arrival time ranges of about ``batch_bytes`` of relevant rows each.

        Each range is committed once staged, so an interrupted run resumes and rerunning a complete one writes nothing.
        """
        commit_log = CommitLog(self.spark, f"{self.out_dir}/backfill")
        if commit_log.latest().get("unread"):
            self._catch_up(commit_log)
        pending_range = (commit_log.latest().get("through"), None)
        source_dfs = {
            n: filter_time_range(
                read_table(self.spark, data_dir, n),
                ARRIVAL_TIME_COLUMNS[n],
                pending_range,
            )
            for n in self.tables
        }
        history_dfs = {
            name: storage.materialize(self.relevant(name, df))
            for name, df in source_dfs.items()
        }
        sizes_df = reduce(
            DataFrame.union,
            (
                estimate_row_sizes(df, ARRIVAL_TIME_COLUMNS[name])
                for name, df in history_dfs.items()
            ),
        )
        time_ranges = split_time_ranges_by_size(
            sizes_df, batch_bytes or self._standard_batch_bytes()
        )
        if len(time_ranges) > 1:
            history_dfs = {
                n: storage.materialize(df.repartitionByRange(ARRIVAL_TIME_COLUMNS[n]))
                for n, df in history_dfs.items()
            }
        for time_range in time_ranges:
            for name, df in history_dfs.items():
                self._publish(
                    name, filter_time_range(df, ARRIVAL_TIME_COLUMNS[name], time_range)
                )
            commit_log.add({"through": time_range[1], "unread": True})
            self._catch_up(commit_log)

    def _catch_up(self, commit_log: CommitLog) -> None:
        _await_termination(self._start_on_intake())
        commit_log.add({"through": commit_log.latest()["through"]})

    def _publish(self, table: str, df: DataFrame) -> None:
        storage.write_parquet_atomically(
            df.distinct(), f"{self.out_dir}/intake/{table}/{uuid.uuid4().hex}"
        )

    def _start_on_intake(self, every: Interval | None = None) -> list[StreamingQuery]:
        def read_staged(table: str) -> DataFrame:
            staging_dir = f"{self.out_dir}/intake/{table}"
            storage.ensure_directory(self.spark, staging_dir)
            return self.spark.readStream.schema(SCHEMAS[table]).parquet(
                staging_dir, recursiveFileLookup=True
            )

        return self._launch(
            self.writers(*map(read_staged, self.tables)), "checkpoints", every
        )


def _await_termination(queries: list[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
