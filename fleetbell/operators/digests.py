"""Parse upgrade step output into sections, digests and package changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.columns import regexp_extract_or_null
from fleetbell.functions.rendering import format_digest
from fleetbell.functions.sections import (
    ITEM_PATTERN,
    extract_counted_section,
    is_header,
    join_section_lines,
    contains_watch_term,
)
from fleetbell.functions.text import split_lines
from fleetbell.functions.times import to_utc_date
from fleetbell.operators.ordered import first_row_per_group

_STEP_COLUMNS = ["run_id", "store_id", "started_at", "ended_at", "exit_code"]


def filter_upgrade_steps(runs: DataFrame) -> DataFrame:
    """Keep upgrade steps regardless of exit code, since a failed upgrade may still have changed packages."""
    return runs.filter("step = 'upgrade'")


def extract_upgrade_sections(runs: DataFrame, strict: bool = True) -> DataFrame:
    """Return one row per upgrade step that has a counted section, with the section's ``lines``.

    With ``strict``, the header must be the first line of the output, so a leading warning suppresses the
    section. Rows are deduplicated after extraction to avoid shuffling the full output.
    """
    has_section = (
        is_header("output")
        if strict
        else F.exists(split_lines("output"), lambda line: is_header(line))
    )
    sections = (
        filter_upgrade_steps(runs)
        .filter(has_section)
        .select(*_STEP_COLUMNS, extract_counted_section("output").alias("lines"))
    )
    return sections.dropDuplicates(["run_id"])


def explode_section_lines(sections: DataFrame) -> DataFrame:
    """Explode the lines from :func:`extract_upgrade_sections`; ``recovered`` flags sections starting after line 1."""
    is_recovered = F.get("lines", 0)["line_no"] > 1
    return sections.withColumn("recovered", is_recovered).select(
        *_STEP_COLUMNS, F.inline("lines"), "recovered"
    )


def build_digest_sections(runs: DataFrame, strict: bool = True) -> DataFrame:
    """Return the ``section`` text for each run that has an upgrade section."""
    return extract_upgrade_sections(runs, strict).select(
        "run_id", "store_id", "started_at", join_section_lines("lines").alias("section")
    )


def extract_logged_sections(steps: DataFrame) -> DataFrame:
    """Extract one upgrade ``section`` per store and local start time from steps parsed from update logs.

    Logs are uploaded repeatedly and may be truncated mid-step. A section is complete (``whole``) if a later
    timestamped line closes its step, or if further output could not change it. Deduplication prefers a
    complete section, then the longest.
    """
    upgrades = steps.filter(
        F.col("step").rlike(r"(\A| )upgrade\z") & is_header("output")
    )
    extended_output = F.when(F.col("torn_line"), F.col("output")).otherwise(
        F.concat("output", F.lit("\n..."))
    )
    is_complete = F.col("closed") | (
        F.size(extract_counted_section(extended_output))
        < F.size(split_lines(extended_output))
    )
    section = join_section_lines(extract_counted_section("output"))
    candidates = upgrades.select(
        "store_id",
        "started_local",
        section.alias("section"),
        is_complete.alias("whole"),
    )
    order_by = (F.desc("whole"), F.length("section").desc(), F.asc("section"))
    return first_row_per_group(candidates, ["store_id", "started_local"], *order_by)


def render_digests(
    sections: DataFrame, watch_term: str, title: str, note: str
) -> DataFrame:
    """Add the ``watched`` flag and notification ``body`` to rows with a ``section``."""
    flagged = sections.withColumn("watched", contains_watch_term("section", watch_term))
    return flagged.withColumn("body", format_digest("section", "watched", title, note))


def classify_digest_outcomes(runs: DataFrame, strict: bool = True) -> DataFrame:
    """Classify each run's digest ``outcome`` as 'sent' or 'skipped', with a ``reason`` if skipped."""
    lines = split_lines("output")
    classification = (
        F.when(F.coalesce(F.rtrim("output", F.lit("\n")), F.lit("")) == "", "no_output")
        .when(is_header("output"), "sent")
        .when(
            F.exists(lines, lambda line: is_header(line)),
            "header_not_first" if strict else "sent",
        )
        .otherwise("no_header")
    )
    steps = runs.withColumn(
        "finding", F.when(F.col("step") == "upgrade", classification)
    )
    per_run = steps.groupBy("run_id").agg(
        F.min_by("store_id", F.struct("started_at", "step")).alias("store_id"),
        to_utc_date(F.min("started_at")).alias("run_day"),
        F.coalesce(F.max("finding"), F.lit("no_upgrade_step")).alias("finding"),
    )
    is_sent = F.col("finding") == "sent"
    return per_run.withColumns(
        {
            "outcome": F.when(is_sent, "sent").otherwise("skipped"),
            "reason": F.when(~is_sent, F.col("finding")),
        }
    ).drop("finding")


def parse_items(runs: DataFrame) -> DataFrame:
    """Parse each item line into ``package``, ``old_version`` and ``new_version``, all null if it is malformed."""
    capture_groups = enumerate(("package", "old_version", "new_version"), start=1)
    items = (
        explode_section_lines(extract_upgrade_sections(runs))
        .filter("role = 'item'")
        .drop("role", "recovered")
    )
    return items.withColumns(
        {
            name: regexp_extract_or_null("line", ITEM_PATTERN, group)
            for group, name in capture_groups
        }
    )


def extract_announced_changes(runs: DataFrame) -> DataFrame:
    """Return all well-formed items as package changes, whether or not their step succeeded."""
    return parse_items(runs).filter(F.rlike("line", F.lit(ITEM_PATTERN)))


def extract_applied_changes(runs: DataFrame) -> DataFrame:
    """Return the package changes from successful upgrade steps."""
    return extract_announced_changes(runs.filter("exit_code = 0"))


def build_daily_sections(changes: DataFrame) -> DataFrame:
    """Build one fleet-wide ``section`` per UTC day, listing new versions by descending store count.

    Stores are aggregated to counts first, so the text size scales with the package catalogue, not the fleet.
    """
    daily_changes = changes.select(
        to_utc_date("started_at").alias("run_day"), "store_id", "package", "new_version"
    ).distinct()
    version_counts = daily_changes.groupBy("run_day", "package", "new_version").count()
    entry = F.struct(
        (-F.col("count")).alias("most_first"),
        "package",
        "new_version",
        F.format_string("%s -> %s (%s)", "package", "new_version", "count").alias(
            "line"
        ),
    )
    sections = version_counts.groupBy("run_day").agg(
        F.size(F.collect_set("package")).cast("bigint").alias("packages"),
        join_section_lines(F.sort_array(F.collect_list(entry))).alias("section"),
    )
    return (
        daily_changes.groupBy("run_day")
        .agg(F.count_distinct("store_id").alias("stores"))
        .join(sections, "run_day")
    )
