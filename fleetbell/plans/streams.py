"""Scheduler entry points that run the streaming jobs with default settings.

With ``arrivals_dir``, a job processes the files added there since its last run with the same ``out_dir``,
then stops. Without it, the job backfills the unprocessed history in ``data_dir``, after which it can switch
to live files. In both cases it returns the current state of its output table.
For custom settings or continuous execution, use the job classes directly.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetbell import defaults
from fleetbell.operators.rules import filter_invalid_rules
from fleetbell.sinks.tables import append_new
from fleetbell.sinks.transports import Transport
from fleetbell.storage import create_scratch_dir
from fleetbell.streaming import matches
from fleetbell.streaming.alerts import AlertStream, PerStoreAlertStream
from fleetbell.streaming.base import StreamJob
from fleetbell.streaming.runs import DigestStream, RunStatusStream


def alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
    complete_through: datetime | None = None,
    webhook_url: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Poll incoming messages every 30 minutes and send one alert per selected message.

    Live jobs pass the current time as ``complete_through`` so that polls run even when no data arrives. Polls
    after that time wait for a later message. Only a trial run (no ``out_dir``) treats the end of input as final.
    """
    job = AlertStream(
        spark,
        data_dir,
        out_dir or create_scratch_dir(spark),
        webhook_url=webhook_url,
        transport=transport,
    )
    _process_input(job, data_dir, arrivals_dir)
    if complete_through:
        job.advance(complete_through)
    elif out_dir is None:
        job.finish()
    return job.result()


def alert_stream_own_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
    first_poll: datetime = defaults.FIRST_POLL,
    complete_through: datetime = defaults.AS_OF,
    transport: Transport | None = None,
) -> DataFrame:
    """Poll each inbox every 30 minutes using its own rule, and record each poll's outcomes and summary line.

    Runs exactly the polls from ``first_poll`` through ``complete_through``, whether or not any data arrived.
    Alerts are sent to each store's own webhook. Stores with an invalid rule are quarantined.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    job = PerStoreAlertStream(
        spark,
        data_dir,
        out_dir,
        first_poll=first_poll,
        last_poll=complete_through,
        transport=transport,
    )
    append_new(
        filter_invalid_rules(job.stores),
        f"{out_dir}/skipped_stores",
        ["store_id", "problem"],
    )
    _process_input(job, data_dir, arrivals_dir)
    job.advance(complete_through)
    return job.result()


def digest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
    webhook_url: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Build one digest for each new upgrade run."""
    job = DigestStream(
        spark,
        out_dir or create_scratch_dir(spark),
        webhook_url=webhook_url,
        transport=transport,
    )
    return _run_stream_job(job, data_dir, arrivals_dir)


def notify_once_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming matches so that each is emitted exactly once."""
    return _run_stream_job(
        matches.MatchStream(spark, out_dir or create_scratch_dir(spark)),
        data_dir,
        arrivals_dir,
    )


def latest_match_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest match per inbox and sender."""
    job = matches.LatestMatchStream(
        spark, data_dir, out_dir or create_scratch_dir(spark)
    )
    return _run_stream_job(job, data_dir, arrivals_dir)


def match_window_counts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Count keyword matches across the fleet in one-hour windows that slide every 30 minutes."""
    return _run_stream_job(
        matches.WindowCountStream(spark, out_dir or create_scratch_dir(spark)),
        data_dir,
        arrivals_dir,
    )


def outage_episodes_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Sessionize notices by inbox and sender into outage episodes, including those still open."""
    return _run_stream_job(
        matches.EpisodeStream(spark, out_dir or create_scratch_dir(spark)),
        data_dir,
        arrivals_dir,
    )


def match_delivery_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Correlate messages with webhook posts to determine which matches were delivered within an hour."""
    return _run_stream_job(
        matches.DeliveryStream(spark, out_dir or create_scratch_dir(spark)),
        data_dir,
        arrivals_dir,
    )


def run_status_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Maintain a status table from the three steps of each update run, which may arrive out of order."""
    return _run_stream_job(
        RunStatusStream(spark, out_dir or create_scratch_dir(spark)),
        data_dir,
        arrivals_dir,
    )


def _run_stream_job(
    job: StreamJob, data_dir: str, arrivals_dir: str | None
) -> DataFrame:
    _process_input(job, data_dir, arrivals_dir)
    return job.result()


def _process_input(job: StreamJob, data_dir: str, arrivals_dir: str | None) -> None:
    if arrivals_dir:
        job.drain(arrivals_dir)
    else:
        job.backfill(data_dir)
