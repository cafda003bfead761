"""Analyze step outcomes, failures and log output from the daily update runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.columns import regexp_extract_or_null
from fleetbell.functions.sections import ITEM_MARKER, is_header
from fleetbell.functions.text import split_line_blocks, mask_digits
from fleetbell.functions.times import seconds_between, to_local_time
from fleetbell.operators.digests import extract_announced_changes, filter_upgrade_steps
from fleetbell.operators.lines import explode_lines
from fleetbell.operators.ordered import match_failures_to_recovery
from fleetbell.operators.rules import with_store_zone
from fleetbell.sources.schemas import STEP_KEY

# Patterns for package manager output: errors, the start and end of an installation, and removals with their sizes.
ERROR_LINE_PATTERN = r"(?dm)^Error:.*"
INSTALL_START_PATTERN = r"\A==> Upgrading (\S+)\z"
INSTALL_END_PATTERN = r"/(?=(\S++(?<=:) ))"
REMOVAL_LINE_PATTERN = r"(?dm)^Removing: .*"
REMOVAL_SIZE_PATTERN = (
    r"\((?:([0-9]+(?:,[0-9]{3})*) files?, )?([0-9]+(?:\.[0-9]+)?)([KMG]?B)\)\z"
)
SIZE_UNITS = ["B", "KB", "MB", "GB"]

# Formats of the line that the update job logs when a step finishes.
STEP_SUCCESS_FORMAT = "%s successful"
STEP_FAILURE_FORMAT = "Error: %s failed with exit code %s"


def explode_output_lines(runs: DataFrame) -> DataFrame:
    """Explode each step's output into numbered lines."""
    return explode_lines(
        runs.filter("output IS NOT NULL").dropDuplicates(STEP_KEY), "output", *STEP_KEY
    )


def label_steps(runs: DataFrame) -> DataFrame:
    """Deduplicate steps and add ``outcome`` ('successful', 'failed' or 'unfinished') and ``log_line``."""
    is_success = F.col("exit_code") == 0
    is_failure = F.col("exit_code") != 0
    outcome = (
        F.when(is_success, "successful")
        .when(is_failure, "failed")
        .otherwise("unfinished")
    )
    log_line = F.when(is_success, F.format_string(STEP_SUCCESS_FORMAT, "step")).when(
        is_failure, F.format_string(STEP_FAILURE_FORMAT, "step", "exit_code")
    )
    return runs.dropDuplicates(STEP_KEY).withColumns(
        {"outcome": outcome, "log_line": log_line}
    )


def build_step_report(runs: DataFrame) -> DataFrame:
    """Extend :func:`label_steps` with each step's duration and whether it started after a failed step in its run."""
    first_failure = F.min(
        F.when(F.col("outcome") == "failed", F.col("started_at"))
    ).over(Window.partitionBy("run_id"))
    return label_steps(runs).select(
        *STEP_KEY,
        "store_id",
        "outcome",
        "log_line",
        seconds_between("started_at", "ended_at").alias("seconds"),
        F.coalesce(first_failure < F.col("started_at"), F.lit(False)).alias(
            "after_failure"
        ),
    )


def find_failure_streaks(runs: DataFrame, min_failures: int) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failures per store and step, ignoring unfinished steps."""
    finished = (
        runs.filter("exit_code IS NOT NULL")
        .select(*STEP_KEY, "store_id", "started_at", "exit_code")
        .distinct()
    )
    failures = match_failures_to_recovery(
        finished, ["store_id", "step"], "started_at", "run_id", F.col("exit_code") != 0
    )
    sort_key = F.struct("started_at", "run_id")
    streaks = failures.groupBy("store_id", "step", "recovered_at", "recovered_by").agg(
        F.min_by("run_id", sort_key).alias("first_run_id"),
        F.min("started_at").alias("first_failed_at"),
        F.count("*").alias("failures"),
        F.max_by("exit_code", sort_key).alias("last_exit_code"),
    )
    return streaks.filter(F.col("failures") >= min_failures).select(
        "store_id",
        "step",
        "first_run_id",
        "first_failed_at",
        "failures",
        "last_exit_code",
        "recovered_at",
    )


def group_failures(runs: DataFrame) -> DataFrame:
    """Aggregate failures by step and ``signature``, the first error line with its digits masked."""
    signature = F.coalesce(
        mask_digits(F.regexp_extract("output", ERROR_LINE_PATTERN, 0)), F.lit("")
    )
    failed = runs.filter("exit_code != 0").select(
        *STEP_KEY, "store_id", "started_at", signature.alias("signature")
    )
    return (
        failed.distinct()
        .groupBy("step", "signature")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("store_id").alias("stores"),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
            F.max_by("run_id", F.struct("started_at", "run_id")).alias("latest_run_id"),
        )
    )


def find_idle_periods(
    runs: DataFrame, stores: DataFrame, end_date: date, fallback_zone: str
) -> DataFrame:
    """Find each store's local date ranges with no runs, from its first run to ``end_date`` inclusive."""
    run_starts = runs.select("store_id", "started_at").distinct()
    local_days = with_store_zone(
        run_starts, stores, fallback_zone, salt_by="started_at", counted=runs
    ).select(
        "store_id", to_local_time("started_at", F.col("zone")).cast("date").alias("day")
    )
    # Deduplicate by store and day so window partitions scale with the number of days rather than runs.
    run_days = local_days.filter(F.col("day") <= end_date).distinct()
    next_day = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = run_days.select(
        "store_id",
        F.date_add("day", 1).alias("first_day"),
        F.coalesce(F.date_sub(next_day, 1), F.lit(end_date)).alias("last_day"),
    )
    return gaps.filter("first_day <= last_day").withColumns(
        {
            "missed_days": F.datediff("last_day", "first_day") + 1,
            "ongoing": F.col("last_day") == end_date,
        }
    )


def find_unconfirmed_changes(runs: DataFrame) -> DataFrame:
    """Return announced changes with no completed installation later in the output, and whether one was ``attempted``.

    To avoid scanning the output once per change, each line is parsed once for installation markers:
    every path suffix ending in ': ' (completed), or the name of the package being upgraded (started).
    Changes are then matched to these markers with an equi-join.
    """
    # Completion markers keep their trailing ': ' so they cannot collide with package names in the join key.
    start_markers, end_markers = (
        F.regexp_extract_all("line", F.lit(pattern))
        for pattern in (INSTALL_START_PATTERN, INSTALL_END_PATTERN)
    )
    colon_follows_slash = F.expr("locate(': ', line, instr(line, '/')) > 0")
    markers = F.when(colon_follows_slash, end_markers).otherwise(start_markers)
    marker_lines = (
        explode_lines(
            filter_upgrade_steps(runs).filter(is_header("output")), "output", "run_id"
        )
        .withColumn("sign", F.explode(markers))
        .groupBy("run_id", "sign")
        .agg(F.max("line_no").alias("last_line_no"))
    )

    def flag_later_marker(
        changes: DataFrame, marker: Column, flag_name: str
    ) -> DataFrame:
        joined = changes.withColumn("sign", marker).join(
            marker_lines, ["run_id", "sign"], "left"
        )
        return joined.select(
            *changes.columns,
            F.expr("coalesce(last_line_no > line_no, false)").alias(flag_name),
        )

    changes = extract_announced_changes(runs).select(
        "run_id", "line_no", "store_id", "package", "new_version", "exit_code"
    )
    flagged = flag_later_marker(
        changes, F.format_string("%s/%s: ", "package", "new_version"), "confirmed"
    )
    return flag_later_marker(
        flagged.filter("NOT confirmed").drop("confirmed"), F.col("package"), "attempted"
    )


def find_skipped_packages(runs: DataFrame) -> DataFrame:
    """Find, per store, packages listed as outdated by a run's update step but missing from its upgrade step."""
    blocks = split_line_blocks(
        "output", lambda line: line.startswith("==>") | line.startswith("You have")
    )
    outdated_lines = F.flatten(
        F.filter(blocks, lambda block: block["head"].startswith("==> Outdated"))["body"]
    )
    outdated = F.regexp_extract_all(F.array_join(outdated_lines, " "), F.lit(r"\S+"), 0)
    upgraded = F.regexp_extract_all(
        "output", F.lit(rf"(?dm)^(?=.*{ITEM_MARKER})(\S+) "), 1
    )

    def select_step_packages(
        step: str, packages: Column, *extra_columns: str
    ) -> DataFrame:
        steps = runs.filter((F.col("step") == step) & F.isnotnull("output"))
        return steps.select(
            "run_id", *extra_columns, F.array_distinct(packages).alias(step)
        ).dropDuplicates(["run_id"])

    updates = select_step_packages("update", outdated, "store_id", "started_at")
    joined = updates.join(select_step_packages("upgrade", upgraded), "run_id")
    packages_by_status = F.array(
        F.struct(
            F.array_except("update", "upgrade").alias("packages"),
            F.lit(True).alias("left_out"),
        ),
        F.struct(
            F.array_intersect("update", "upgrade").alias("packages"),
            F.lit(False).alias("left_out"),
        ),
    )
    return (
        joined.select("store_id", "started_at", F.inline(packages_by_status))
        .withColumn("package", F.explode("packages"))
        .groupBy("store_id", "package")
        .agg(
            F.count("*").alias("runs_outdated"),
            F.count_if("left_out").alias("runs_left_out"),
            F.max(F.when(F.col("left_out"), F.col("started_at"))).alias(
                "last_left_out_at"
            ),
        )
        .filter("runs_left_out > 0")
    )


def summarize_space_freed(runs: DataFrame) -> DataFrame:
    """Return total removals, removals with no parsable size, and files and bytes freed per store and step."""
    removal_lines = F.regexp_extract_all("output", F.lit(REMOVAL_LINE_PATTERN), 0)
    size_suffixes = F.transform(
        removal_lines, lambda line: F.regexp_extract(line, REMOVAL_SIZE_PATTERN, 0)
    )
    removals = (
        runs.filter("contains(output, 'Removing: ')")
        .select(*STEP_KEY, "store_id", size_suffixes.alias("brackets"))
        .dropDuplicates(STEP_KEY)
        .select("store_id", "step", F.explode("brackets").alias("bracket"))
    )
    raw_count, raw_size, unit = (
        regexp_extract_or_null("bracket", REMOVAL_SIZE_PATTERN, group)
        for group in (1, 2, 3)
    )
    has_size = F.col("bracket") != ""
    file_count = F.when(
        has_size,
        F.replace(F.coalesce(raw_count, F.lit("1")), F.lit(",")).try_cast("bigint"),
    )
    size_bytes = raw_size.cast("double") * F.pow(
        1024.0, F.array_position(F.lit(SIZE_UNITS), unit) - 1
    )
    # Whole bytes sum exactly, so sum the fractional parts separately to avoid floating-point drift from task order.
    with_sizes = removals.withColumn("size", F.coalesce(size_bytes, F.lit(0.0)))
    return with_sizes.groupBy("store_id", "step").agg(
        F.count("*").alias("removals"),
        F.count_if(~has_size).alias("unsized"),
        F.try_sum(F.coalesce(file_count, F.lit(0))).alias("files"),
        F.expr("sum(size - size % 1) + sum(size % 1)").alias("freed_bytes"),
    )
