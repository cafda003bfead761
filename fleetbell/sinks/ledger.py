"""The alert ledger, which tracks the IDs of messages that need no further alert."""

from pyspark.sql import DataFrame, SparkSession

from fleetbell.interval import Interval
from fleetbell.operators.joins import bloom_prefilter_if_large
from fleetbell.sinks.tables import VersionedTable
from fleetbell.sources.schemas import MESSAGE_KEY, SCHEMAS
from fleetbell.sources.tables import read_ledger


class Ledger(VersionedTable):
    """The ledger in a job's output directory. It starts empty and holds one row per message key."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, f"{out_dir}/ledger", SCHEMAS["ledger"])

    def next_poll(self, poll_interval: Interval) -> int | None:
        """Return the next poll time in Unix seconds, or None if no append has recorded a ``last_poll``."""
        last_poll = self.progress().get("last_poll")
        return (
            None
            if last_poll is None
            else poll_interval.floor(last_poll) + poll_interval.seconds
        )

    def append(self, messages: DataFrame, **progress: int) -> None:
        """Mark messages as notified, skipping those already in the ledger."""
        keys_df = messages.select(*MESSAGE_KEY).distinct()
        self.merge(
            keys_df.join(
                bloom_prefilter_if_large(self.read(), keys_df, MESSAGE_KEY),
                MESSAGE_KEY,
                "left_anti",
            ),
            **progress,
        )


def read_current_entries(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the ledger in ``out_dir`` if it exists, otherwise fall back to the input ledger."""
    ledger = Ledger(spark, out_dir)
    return ledger.read() if ledger.exists() else read_ledger(spark, data_dir)


def read_combined_entries(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Union the ledger in ``out_dir`` with the input ledger, which the fleet's machines keep appending to."""
    return (
        Ledger(spark, out_dir)
        .read()
        .union(read_ledger(spark, data_dir).select(*MESSAGE_KEY))
    )


def get_or_create_ledger(spark: SparkSession, data_dir: str, out_dir: str) -> Ledger:
    """Return the ledger in ``out_dir``, seeding it on first use from the input ledger, which is not modified."""
    ledger = Ledger(spark, out_dir)
    if not ledger.exists():
        ledger.replace(read_ledger(spark, data_dir).select(*MESSAGE_KEY).distinct())
    return ledger
