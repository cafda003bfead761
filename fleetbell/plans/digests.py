"""Digest jobs: report the packages upgraded by each update run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell import defaults
from fleetbell.functions.rendering import prepend_machine_heading
from fleetbell.operators import digests
from fleetbell.operators.joins import salted_lookup_join
from fleetbell.operators.ordered import first_row_per_group
from fleetbell.sinks.outbox import DigestOutbox, Outbox, require_webhook
from fleetbell.sinks.tables import append_new
from fleetbell.sinks.transports import HTTP, Transport, accept_all, unreliable_stand_in
from fleetbell.sources.host_files import logged_steps
from fleetbell.sources.tables import read_runs, read_table, read_tables
from fleetbell.storage import materialize, run_concurrently, create_scratch_dir


def run_digest_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    webhook_url: str,
    watch_term: str = defaults.WATCH_TERM,
    title: str = defaults.DIGEST_TITLE,
    note: str = defaults.WATCH_NOTE,
    strict: bool = True,
    transport: Transport | None = HTTP,
) -> DataFrame:
    """Post one digest for each run that upgraded packages, and return the new digests.

    Every run is recorded in the audit log as sent or skipped. With ``strict=False``, package lists
    preceded by warnings are also detected.
    """
    require_webhook(webhook_url)
    runs = read_runs(spark, data_dir)
    outbox = DigestOutbox(spark, out_dir, webhook_url)
    rendered = digests.render_digests(
        digests.build_digest_sections(runs, strict), watch_term, title, note
    )
    stored = outbox.store(rendered.drop("started_at"))
    run_concurrently(
        spark,
        lambda: outbox.deliver(transport),
        lambda: _append_audit_log(runs, out_dir, strict),
    )
    return stored


def upgrade_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the digest job with the default text, executing every step without sending anything."""
    out_dir = create_scratch_dir(spark)
    return run_digest_job(
        spark,
        data_dir,
        out_dir,
        webhook_url=defaults.TEST_WEBHOOK_URL,
        transport=accept_all,
    )


def upgrade_digest_from_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    watch_term: str = defaults.WATCH_TERM,
    title: str = defaults.DIGEST_TITLE,
    note: str = defaults.WATCH_NOTE,
    webhook_url: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Build one digest per upgrade for machines that upload only raw update logs.

    Truncated package lists are recorded in ``torn_sections`` and deferred until a complete copy is uploaded.
    """
    digest_dir = f"{out_dir or create_scratch_dir(spark)}/log_digests"
    outbox = Outbox(
        spark, digest_dir, "store_id bigint, started_local string", webhook_url
    )
    sections = materialize(
        digests.extract_logged_sections(
            logged_steps(read_table(spark, data_dir, "host_files"))
        )
    )
    append_new(
        sections.filter("NOT whole").drop("whole"),
        f"{digest_dir}/torn_sections",
        ["store_id", "started_local"],
    )
    stored = outbox.store(
        digests.render_digests(
            sections.filter("whole").drop("whole"), watch_term, title, note
        )
    )
    outbox.deliver(transport)
    return stored


def run_own_webhook_digest_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    watch_term: str = defaults.WATCH_TERM,
    title: str = defaults.DIGEST_TITLE,
    note: str = defaults.WATCH_NOTE,
    transport: Transport | None = HTTP,
) -> DataFrame:
    """Post each digest to its machine's webhook, with a heading that identifies the machine.

    Returns every digest with its ``tries`` and ``state``. Undelivered digests are retried on a later run. Machines
    that have digests but no webhook are recorded in ``stores_without_webhook``.
    """
    runs, stores = read_tables(spark, data_dir, "command_runs", "stores")
    rendered = digests.render_digests(
        digests.build_digest_sections(runs), watch_term, title, note
    )
    with_host_name = salted_lookup_join(
        rendered, stores.select("store_id", "host_name"), ["store_id"], salt_by="run_id"
    )
    outbox = DigestOutbox(spark, out_dir, stores)
    body = prepend_machine_heading("store_id", "host_name", "body")
    outbox.store(
        with_host_name.select(
            "run_id", "store_id", "host_name", "watched", body.alias("body")
        )
    )
    outbox.deliver(transport)

    states = outbox.states(
        "store_id bigint, host_name string, watched boolean, body string"
    )
    stores_without_webhook = (
        states.filter("state = 'no_webhook'").select("store_id", "host_name").distinct()
    )
    append_new(
        stores_without_webhook, f"{out_dir}/stores_without_webhook", ["store_id"]
    )
    return states.select(
        "run_id",
        "store_id",
        "host_name",
        "webhook_url",
        "watched",
        "body",
        "tries",
        "state",
    )


def upgrade_digest_own_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run per-machine digest delivery with a fake transport that rejects first attempts and revoked webhooks."""
    return run_own_webhook_digest_job(
        spark, data_dir, create_scratch_dir(spark), transport=unreliable_stand_in
    )


def digest_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = True,
) -> DataFrame:
    """Record whether each run produces a digest, with the reason if it is skipped.

    A run with a late-arriving upgrade step gets a second audit entry, and only that entry is returned.
    """
    audit_log = _append_audit_log(
        read_runs(spark, data_dir), out_dir or create_scratch_dir(spark), strict
    )
    return first_row_per_group(
        audit_log, ["run_id"], F.equal_null("reason", F.lit("no_upgrade_step"))
    )


def fleet_daily_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    through: date = date.max,
    watch_term: str = defaults.WATCH_TERM,
    title: str = defaults.DIGEST_TITLE,
    note: str = defaults.WATCH_NOTE,
    webhook_url: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Build one fleet-wide digest per UTC day instead of one per machine.

    Each day's digest is sent only once, so scheduled runs should set ``through`` to the last complete day.
    """
    outbox = Outbox(
        spark,
        f"{out_dir or create_scratch_dir(spark)}/daily_digests",
        "run_day date",
        webhook_url,
    )
    changes = digests.extract_announced_changes(read_runs(spark, data_dir))
    sections = digests.build_daily_sections(changes).filter(F.col("run_day") <= through)
    stored = outbox.store(digests.render_digests(sections, watch_term, title, note))
    outbox.deliver(transport)
    return stored.drop("body")


def upgrade_sections_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each run's package list, using lenient parsing to recover lists preceded by warnings."""
    lines = digests.explode_section_lines(
        digests.extract_upgrade_sections(read_runs(spark, data_dir), strict=False)
    )
    return lines.select("run_id", "line_no", "line", "role", "recovered")


def package_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each digest item line into package, old version and new version."""
    items = digests.parse_items(read_runs(spark, data_dir))
    return items.select(
        "run_id", "line_no", "store_id", "line", "package", "old_version", "new_version"
    )


def _append_audit_log(runs: DataFrame, out_dir: str, strict: bool) -> DataFrame:
    outcomes = digests.classify_digest_outcomes(runs, strict)
    return append_new(
        outcomes, f"{out_dir}/digest_audit", ["run_id", "reason"], by_day="run_day"
    )
