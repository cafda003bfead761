"""Jobs that track the fleet's packages and versions from upgrade run output."""

from pyspark.sql import DataFrame, SparkSession

from fleetbell.operators import companions, packages
from fleetbell.operators.batches import split_time_ranges_by_count, filter_time_range
from fleetbell.operators.digests import (
    extract_announced_changes,
    extract_applied_changes,
)
from fleetbell.sinks.tables import VersionedTable
from fleetbell.sources.tables import read_runs
from fleetbell.storage import create_scratch_dir


def package_inventory_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Upsert changes from upgrade runs into the inventory of each machine's current package versions.

    Runs are merged in ``batches``, each committed separately. Late-arriving or duplicate runs
    never overwrite newer data.
    """
    runs = read_runs(spark, data_dir)
    path = f"{out_dir or create_scratch_dir(spark)}/inventory"
    inventory = VersionedTable(
        spark, path, packages.INVENTORY_SCHEMA, packages.combine_inventory, max_parts=1
    )
    for time_range in split_time_ranges_by_count(runs, "started_at", batches):
        inventory.merge(
            packages.changes_to_inventory(
                extract_applied_changes(
                    filter_time_range(runs, "started_at", time_range)
                )
            )
        )
    return inventory.read().drop("line_no")


def package_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each machine's package version history with validity periods, flagging unreported upgrades."""
    history = VersionedTable(
        spark,
        f"{out_dir or create_scratch_dir(spark)}/version_history",
        packages.HISTORY_SCHEMA,
    )
    history.replace(
        packages.build_version_history(
            extract_applied_changes(read_runs(spark, data_dir))
        )
    )
    return history.read()


def package_version_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the machines whose last reported version of a package is behind the latest version in the fleet."""
    return packages.find_outdated_installs(
        extract_applied_changes(read_runs(spark, data_dir))
    )


def package_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily adoption of each new package version across the fleet."""
    return packages.compute_daily_adoption(
        extract_applied_changes(read_runs(spark, data_dir))
    )


def version_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the fleet's version changes as major, minor, patch or downgrade."""
    return packages.classify_changes(
        extract_announced_changes(read_runs(spark, data_dir))
    )


def version_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path of successful upgrades from each known package version to the current one."""
    return packages.find_upgrade_paths(
        extract_applied_changes(read_runs(spark, data_dir))
    )


def packages_upgraded_together(
    spark: SparkSession, data_dir: str, *, min_shared_runs: int = 3
) -> DataFrame:
    """Find the pairs of packages that tend to be upgraded in the same run."""
    return companions.find_co_upgrade_pairs(
        extract_announced_changes(read_runs(spark, data_dir)), min_shared_runs
    )


def package_upgrade_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_shared_runs: int = 3,
    min_shared_percent: int = 40,
) -> DataFrame:
    """Group packages that are upgraded together, so that digests and rollbacks can treat them as a unit."""
    changes = extract_announced_changes(read_runs(spark, data_dir))
    return companions.find_co_upgrade_groups(
        changes, min_shared_runs, min_shared_percent
    )
