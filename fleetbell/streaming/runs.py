"""Streaming jobs for update run steps. Steps may arrive out of order and arbitrarily late, so no watermark is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import defaults
from fleetbell.operators.digests import (
    build_digest_sections,
    render_digests,
    filter_upgrade_steps,
)
from fleetbell.sinks.outbox import DigestOutbox
from fleetbell.sinks.tables import VersionedTable
from fleetbell.sinks.transports import Transport
from fleetbell.sources.schemas import RUN_STEPS
from fleetbell.streaming.base import UnorderedStreamJob

# ``seen``, ``succeeded`` and ``failed`` are bitmasks with one bit per step, so duplicate steps have no effect.
_PROGRESS_SCHEMA = "run_id bigint, seen int, succeeded int, failed int, started_at timestamp, ended_at timestamp"


class DigestStream(UnorderedStreamJob):
    """Writes one digest per incoming upgrade run. Without a ``transport``, digests stay queued in the outbox."""

    tables = ("command_runs",)
    query_name = "digests"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        *,
        webhook_url: str | None = None,
        transport: Transport | None = None,
        watch_term: str = defaults.WATCH_TERM,
        title: str = defaults.DIGEST_TITLE,
        note: str = defaults.WATCH_NOTE,
    ) -> None:
        super().__init__(spark, out_dir)
        self._transport = transport
        self._watch_term = watch_term
        self._title = title
        self._note = note
        self.outbox = DigestOutbox(spark, out_dir, webhook_url)

    def relevant(self, runs_df: DataFrame) -> DataFrame:
        return filter_upgrade_steps(runs_df)

    def result(self) -> DataFrame:
        return self.outbox.items(
            "store_id bigint, started_at timestamp, section string, watched boolean"
        )

    def take(self, runs_df: DataFrame) -> None:
        digests_df = render_digests(
            build_digest_sections(runs_df), self._watch_term, self._title, self._note
        )
        self.outbox.store(digests_df)
        self.outbox.deliver(self._transport)


class RunStatusStream(UnorderedStreamJob):
    """Updates each run's status ('ok', 'failed' or 'incomplete') as its steps arrive."""

    tables = ("command_runs",)
    query_name = "run_progress"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self._progress = VersionedTable(
            spark, f"{out_dir}/run_progress", _PROGRESS_SCHEMA, _aggregate_progress
        )

    def relevant(self, runs_df: DataFrame) -> DataFrame:
        step_bit = F.coalesce(
            *(
                F.when(F.col("step") == step, 1 << index)
                for index, step in enumerate(RUN_STEPS)
            )
        )
        steps_df = runs_df.filter(F.col("step").isin(RUN_STEPS)).withColumn(
            "seen", step_bit
        )
        return steps_df.selectExpr(
            "run_id",
            "seen",
            "if(exit_code = 0, seen, 0) AS succeeded",
            "if(exit_code != 0, seen, 0) AS failed",
            "started_at",
            "ended_at",
        )

    def take(self, progress: DataFrame) -> None:
        self._progress.merge(progress)

    def result(self) -> DataFrame:
        status = F.when(F.col("failed") != 0, "failed").when(
            F.bit_count("succeeded") == len(RUN_STEPS), "ok"
        )
        return self._progress.read().select(
            "run_id",
            F.bit_count("seen").alias("steps_seen"),
            F.bit_count("failed").alias("failed_steps"),
            status.otherwise("incomplete").alias("status"),
            "started_at",
            "ended_at",
        )


def _aggregate_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy("run_id").agg(
        *(F.bit_or(name).alias(name) for name in ("seen", "succeeded", "failed")),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
