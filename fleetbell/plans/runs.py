"""Health reports for the daily update runs, including details omitted from digests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetbell import defaults
from fleetbell.operators import runs
from fleetbell.sources.tables import read_runs, read_table


def command_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all captured command output into a searchable table of numbered lines."""
    return runs.explode_output_lines(read_runs(spark, data_dir))


def step_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every step as successful, failed or unfinished, with its log line and duration."""
    return runs.build_step_report(read_runs(spark, data_dir))


def step_failure_streaks(
    spark: SparkSession, data_dir: str, *, min_failures: int = 2
) -> DataFrame:
    """Find machines with consecutive failures of the same step."""
    return runs.find_failure_streaks(read_runs(spark, data_dir), min_failures)


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the fleet's failed steps by their error message."""
    return runs.group_failures(read_runs(spark, data_dir))


def missed_update_days(
    spark: SparkSession, data_dir: str, *, through: date = defaults.LAST_DAY
) -> DataFrame:
    """Find the local date ranges in which a machine's daily update did not run."""
    stores = read_table(spark, data_dir, "stores")
    return runs.find_idle_periods(
        read_runs(spark, data_dir), stores, through, defaults.DISPLAY_TIMEZONE
    )


def announced_not_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages that a digest reported as updated although the output shows no completed installation."""
    return runs.find_unconfirmed_changes(read_runs(spark, data_dir))


def outdated_not_upgraded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages that a machine repeatedly lists as outdated but does not upgrade."""
    return runs.find_skipped_packages(read_runs(spark, data_dir))


def cleanup_space_freed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the files removed and disk space freed by upgrades and cleanups on each machine."""
    return runs.summarize_space_freed(read_runs(spark, data_dir))
