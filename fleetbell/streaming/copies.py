"""Streaming deduplication with bounded state."""

from pyspark.sql import DataFrame

from fleetbell.interval import Interval
from fleetbell.sources.schemas import MESSAGE_KEY


def notify_once(
    messages_df: DataFrame, watermark_delay: Interval, time_column: str = "received_at"
) -> DataFrame:
    """Deduplicate a message stream, evicting state that falls ``watermark_delay`` behind the latest ``time_column``.

    The watermark defaults to ``received_at``, which is the same for all duplicates. Use the message's own
    timestamp only after validating it: a single future-dated row would cause all valid rows to be dropped as late.
    """
    return messages_df.withWatermark(time_column, str(watermark_delay)).dropDuplicates(
        [*MESSAGE_KEY, time_column]
    )
