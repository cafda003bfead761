"""Fleet-wide health reporting for troubleshooting."""

from pyspark.sql import DataFrame, SparkSession

from fleetbell import defaults
from fleetbell.operators.digests import filter_upgrade_steps
from fleetbell.operators.health import summarize_machine_health
from fleetbell.operators.logged_runs import (
    deduplicate_logged_steps,
    resolve_step_timestamps,
)
from fleetbell.sources.host_files import logged_polls, logged_steps
from fleetbell.sources.tables import read_tables


def machine_health_report(
    spark: SparkSession, data_dir: str, *, zone: str = defaults.DISPLAY_TIMEZONE
) -> DataFrame:
    """Report the status and last success times of each machine's rule, polls, webhook and upgrades.

    For machines with no reported runs, falls back to the upgrades parsed from their logs.
    """
    table_names = ("stores", "host_files", "delivery_attempts", "command_runs")
    stores, files, attempts, runs = read_tables(spark, data_dir, *table_names)
    reported_upgrades = filter_upgrade_steps(runs).dropDuplicates(["run_id"])
    logged_upgrades = deduplicate_logged_steps(
        resolve_step_timestamps(
            filter_upgrade_steps(logged_steps(files)), runs, stores, zone
        )
    )
    return summarize_machine_health(
        stores,
        logged_polls(files),
        attempts,
        reported_upgrades.unionByName(logged_upgrades, allowMissingColumns=True),
    )
