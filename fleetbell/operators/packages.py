"""Track installed package versions and their adoption across the fleet from a table of version changes.

Names and versions are compared as exact strings; only :func:`classify_changes` parses version numbers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.sections import classify_version_change
from fleetbell.functions.times import to_utc_date
from fleetbell.operators.graphs import shortest_paths
from fleetbell.operators.joins import lookup_join
from fleetbell.operators.ordered import NearestNonNull, RunningSum, with_window_measures
from fleetbell.storage import materialize

INVENTORY_SCHEMA = (
    "store_id bigint, package string, version string, upgraded_at timestamp, run_id bigint, line_no int,"
    " first_upgraded_at timestamp"
)
HISTORY_SCHEMA = (
    "store_id bigint, package string, period_no int, version string, valid_from timestamp,"
    " valid_to timestamp, gap_before boolean"
)

INSTALL_KEY = ["store_id", "package"]
_CHANGE_ORDER = ["started_at", "run_id", "line_no"]


def changes_to_inventory(changes: DataFrame) -> DataFrame:
    """Map each change to an inventory row, without aggregating."""
    return changes.select(
        *INSTALL_KEY,
        F.col("new_version").alias("version"),
        F.col("started_at").alias("upgraded_at"),
        "run_id",
        "line_no",
        F.col("started_at").alias("first_upgraded_at"),
    )


def combine_inventory(entries: DataFrame) -> DataFrame:
    """Return the latest entry per store and package, regardless of input order or duplicates."""
    merged = entries.groupBy(*INSTALL_KEY).agg(
        F.max(F.struct("upgraded_at", "run_id", "line_no", "version")).alias("latest"),
        F.min("first_upgraded_at").alias("first_upgraded_at"),
    )
    return merged.select(*INSTALL_KEY, "latest.*", "first_upgraded_at")


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version history for each store and package.

    ``gap_before`` flags a period whose ``old_version`` differs from the last known version,
    which indicates an unreported upgrade.
    """
    history = changes.select(*INSTALL_KEY, *_CHANGE_ORDER, "old_version", "new_version")
    with_previous = with_window_measures(
        history, INSTALL_KEY, _CHANGE_ORDER, last_known=NearestNonNull("new_version")
    )
    periods = with_window_measures(
        with_previous.filter("new_version IS DISTINCT FROM last_known"),
        INSTALL_KEY,
        _CHANGE_ORDER,
        earlier=RunningSum(F.lit(1)),
        valid_to=NearestNonNull("started_at", later=True),
    )
    return periods.select(
        *INSTALL_KEY,
        (F.col("earlier") + 1).cast("int").alias("period_no"),
        F.col("new_version").alias("version"),
        F.col("started_at").alias("valid_from"),
        "valid_to",
        F.expr("coalesce(last_known != old_version, false)").alias("gap_before"),
    )


def find_outdated_installs(changes: DataFrame) -> DataFrame:
    """Return installs that are behind the fleet's newest release, ordering releases by first-seen time."""
    per_version = _aggregate_by_store_and_version(changes)
    releases = per_version.groupBy("package", "version").agg(
        F.min("first_at").alias("released_at")
    )
    newest_first = Window.partitionBy("package").orderBy(
        F.desc("released_at"), F.desc("version")
    )
    superseded = releases.select(
        "package",
        "version",
        F.first("version").over(newest_first).alias("newest_version"),
        (F.row_number().over(newest_first) - 1).alias("releases_behind"),
        F.lag("released_at").over(newest_first).alias("behind_since"),
    ).filter("releases_behind > 0")
    installs = per_version.groupBy(*INSTALL_KEY).agg(
        F.max_by("version", "last_change").alias("version")
    )
    return lookup_join(installs, superseded, ["package", "version"], "inner")


def compute_daily_adoption(changes: DataFrame) -> DataFrame:
    """Compute new adopters, cumulative adopters and their share of package users per package, version and UTC day."""
    adoptions = _aggregate_by_store_and_version(changes)
    user_counts = adoptions.groupBy("package").agg(
        F.count_distinct("store_id").alias("users")
    )
    daily = adoptions.groupBy(
        "package", "version", to_utc_date("first_at").alias("adoption_day")
    ).agg(F.count("*").alias("adopters"))
    running_total = F.sum("adopters").over(
        Window.partitionBy("package", "version").orderBy("adoption_day")
    )
    cumulative = lookup_join(
        daily.withColumn("adopters_so_far", running_total),
        user_counts,
        ["package"],
        "inner",
    )
    return cumulative.withColumn(
        "fleet_share", F.col("adopters_so_far") / F.col("users")
    ).drop("users")


def classify_changes(changes: DataFrame) -> DataFrame:
    """Return each distinct version change with its ``kind``, run count and store count."""
    key = ["package", "old_version", "new_version"]
    # Each run belongs to one store, so the per-store distinct run counts can be summed.
    per_store = changes.groupBy(*key, "store_id").agg(
        F.count_distinct("run_id").alias("runs")
    )
    counts = per_store.groupBy(*key).agg(
        F.sum("runs").alias("runs"), F.count("*").alias("stores")
    )
    return counts.select(
        *key,
        classify_version_change("old_version", "new_version").alias("kind"),
        "runs",
        "stores",
    )


def find_upgrade_paths(changes: DataFrame) -> DataFrame:
    """Find the fewest observed ``hops`` from each package version to the last one installed, and the next hop."""
    last_change = F.max(F.struct(*_CHANGE_ORDER)).alias("last_change")
    edges = materialize(
        changes.groupBy("package", "old_version", "new_version").agg(last_change)
    )
    targets = edges.groupBy("package").agg(F.max_by("new_version", "last_change"))
    paths = shortest_paths(
        edges.drop("last_change").toDF("graph", "source", "target"),
        targets.toDF("graph", "goal"),
    )
    return paths.toDF("package", "version", "target_version", "hops", "next_version")


def _aggregate_by_store_and_version(changes: DataFrame) -> DataFrame:
    """Return each store's first and last change to each version, materialized so run output is parsed only once."""
    return materialize(
        changes.groupBy(*INSTALL_KEY, F.col("new_version").alias("version")).agg(
            F.min("started_at").alias("first_at"),
            F.max(F.struct(*_CHANGE_ORDER)).alias("last_change"),
        )
    )
