"""Idempotent ingestion jobs that load machine uploads into clean tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import defaults
from fleetbell.functions.times import to_utc_date
from fleetbell.operators import logged_runs, quality
from fleetbell.operators.joins import bloom_prefilter
from fleetbell.operators.messages import deduplicate_messages
from fleetbell.sinks.tables import VersionedTable, append_new, read_appended
from fleetbell.sources import host_files, uploads
from fleetbell.sources.schemas import (
    INBOX_KEYS,
    MESSAGE_DAY,
    MESSAGE_KEY,
    SCHEMAS,
    STEP_KEY,
)
from fleetbell.sources.snapshots import Snapshots
from fleetbell.sources.tables import (
    INBOX_TABLES,
    read_inbox,
    read_table,
    read_tables,
    table_path,
)
from fleetbell.storage import exists, materialize, run_concurrently, create_scratch_dir

MERGED_SCHEMA = f"{SCHEMAS['messages']}, action string"

_LINE_KEY = ["file_id", "line_no"]


def run_upload_job(
    spark: SparkSession, data_dir: str, *, uploads_dir: str
) -> DataFrame:
    """Append uploaded raw database, ledger and log files to the tables in ``data_dir``.

    Returns the total file count per store and kind after the load.
    """
    snapshots = append_new(
        uploads.read_uploaded_snapshots(spark, uploads_dir),
        table_path(data_dir, "store_snapshots"),
        ["snapshot_id"],
    )
    text_files = append_new(
        uploads.read_uploaded_text_files(spark, uploads_dir),
        table_path(data_dir, "host_files"),
        ["file_id"],
    )
    files = text_files.select("store_id", "kind").union(
        snapshots.select("store_id", F.lit("snapshot"))
    )
    return files.groupBy("store_id", "kind").agg(F.count("*").alias("files"))


def message_tables_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and load the raw inbox exports, quarantine invalid messages, and return a load report.

    ``out_dir`` can be used as the ``data_dir`` of the inbox jobs. Messages are partitioned by day,
    so a poll reads only the partitions within its lookback window.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    inbox = read_inbox(spark, data_dir)
    messages_with_status = quality.with_load_status(inbox.messages)
    valid_messages = deduplicate_messages(
        messages_with_status.filter("status = 'loaded'")
    ).drop("status")
    rejected_messages = deduplicate_messages(
        messages_with_status.filter("status != 'loaded'")
    )
    run_concurrently(
        spark,
        partial(
            append_new,
            valid_messages,
            table_path(out_dir, "messages"),
            MESSAGE_KEY,
            by_day=MESSAGE_DAY,
        ),
        partial(
            append_new, rejected_messages, f"{out_dir}/rejected_messages", MESSAGE_KEY
        ),
        *(
            partial(
                append_new,
                df.dropDuplicates(INBOX_KEYS[name]),
                table_path(out_dir, name),
                INBOX_KEYS[name],
            )
            for name, df in zip(INBOX_TABLES, inbox)
            if name != "messages"
        ),
    )
    return quality.build_load_report(messages_with_status)


def message_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per inbox, the broken or ambiguous links that cause missing alert senders or duplicate results."""
    return quality.audit_links(read_inbox(spark, data_dir))


def snapshot_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded inbox snapshots into four fleet-wide tables, quarantining unreadable files.

    Ingestion is incremental: only new snapshots are decoded. Returns all stored messages, with a
    ``links`` column counting each message's links within its own snapshot.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    files = read_table(spark, data_dir, "store_snapshots")
    ingested_path = f"{out_dir}/ingested_snapshots"
    if exists(spark, ingested_path):
        new_files = files.join(
            read_appended(spark, ingested_path, "snapshot_id bigint"),
            "snapshot_id",
            "left_anti",
        )
        files = bloom_prefilter(files, new_files, ["snapshot_id"])
    snapshots = Snapshots.decode(files)
    unreadable_snapshots = snapshots.verdicts().filter("reason IS NOT NULL")
    messages, links, *_ = run_concurrently(
        spark,
        *(
            partial(
                append_new,
                snapshots.table(name),
                f"{out_dir}/snapshot_{name}",
                ["snapshot_id", *INBOX_KEYS[name]],
            )
            for name in INBOX_TABLES
        ),
        partial(
            append_new,
            unreadable_snapshots,
            f"{out_dir}/unreadable_snapshots",
            ["snapshot_id"],
        ),
    )
    append_new(
        snapshots.verdicts().select("snapshot_id"), ingested_path, ["snapshot_id"]
    )
    join_keys = ["snapshot_id", "message_id"]
    return messages.join(
        links.groupBy(*join_keys).agg(F.count("*").alias("links")), join_keys, "left"
    ).fillna({"links": 0})


def snapshot_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes from each inbox's latest readable snapshot into the messages.

    Removed rows are soft-deleted. The merged table atomically replaces its previous version.
    """
    snapshots = Snapshots.newest_readable(
        read_table(spark, data_dir, "store_snapshots"), tables=["messages"]
    )
    messages = read_table(spark, data_dir, "messages")
    path = f"{out_dir or create_scratch_dir(spark)}/merged_messages"
    merged_table = VersionedTable(spark, path, MERGED_SCHEMA)
    merged_table.replace(
        quality.merge_snapshots(
            messages, snapshots.newest(), snapshots.newest_table("messages")
        )
    )
    return merged_table.read().select(*MESSAGE_KEY, "action", "date_ns", "text")


def update_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the update job's raw log files into step records with their output and exit codes."""
    files = read_table(spark, data_dir, "host_files")
    steps = host_files.logged_steps(files).drop("closed", "torn_line")
    return _write_log_records(
        files, "update_log", steps, out_dir or create_scratch_dir(spark)
    )


def update_log_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    zone: str = defaults.DISPLAY_TIMEZONE,
) -> DataFrame:
    """Reconstruct runs for machines that upload only logs, and merge them into a copy of the run table.

    Returns the reconstructed steps. Timestamps are parsed in each store's time zone, falling back to ``zone``.
    Steps with an invalid start time are quarantined. The ``merged_command_runs`` table is replaced atomically.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    files, runs, stores = read_tables(
        spark, data_dir, "host_files", "command_runs", "stores"
    )
    timestamped_steps = logged_runs.resolve_step_timestamps(
        host_files.logged_steps(files), runs, stores, zone
    )
    invalid_steps = timestamped_steps.filter("started_at IS NULL").select(
        *_LINE_KEY, "store_id", "step", "started_local"
    )
    append_new(invalid_steps, f"{out_dir}/steps_with_impossible_start", _LINE_KEY)

    reconstructed_steps = materialize(
        logged_runs.assemble_runs(
            logged_runs.deduplicate_logged_steps(timestamped_steps), runs
        )
    )
    merged_table = VersionedTable(
        spark, f"{out_dir}/merged_command_runs", SCHEMAS["command_runs"]
    )
    merged_table.replace(
        runs.dropDuplicates(STEP_KEY).unionByName(
            reconstructed_steps, allowMissingColumns=True
        )
    )
    return reconstructed_steps


def poll_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the alert job's raw log files into one record per poll, partitioned by day."""
    files = read_table(spark, data_dir, "host_files")
    polls = host_files.logged_polls(files).withColumn(
        "poll_day", to_utc_date("polled_at")
    )
    return _write_log_records(
        files,
        "poll_log",
        polls,
        out_dir or create_scratch_dir(spark),
        by_day="poll_day",
    ).drop("poll_day")


def _write_log_records(
    files: DataFrame,
    kind: str,
    records: DataFrame,
    out_dir: str,
    by_day: str | None = None,
) -> DataFrame:
    stored_records, _ = run_concurrently(
        files.sparkSession,
        partial(append_new, records, f"{out_dir}/{kind}", _LINE_KEY, by_day),
        partial(
            append_new,
            host_files.find_empty_files(files, kind),
            f"{out_dir}/{kind}_without_text",
            ["file_id"],
        ),
    )
    return stored_records
