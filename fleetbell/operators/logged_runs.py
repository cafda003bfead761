"""Reconstruct update runs from the steps recorded in machine logs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.times import from_local_time, seconds_between
from fleetbell.operators.joins import lookup_join, salted_lookup_join
from fleetbell.operators.ordered import (
    NearestNonNull,
    first_row_per_group,
    with_window_measures,
)
from fleetbell.operators.rules import with_store_zone
from fleetbell.sources.schemas import RUN_STEPS
from fleetbell.storage import materialize

MAX_STEP_GAP_SECONDS = 60

_LOGGED_STEP_KEY = ["store_id", "step", "started_at"]
_LOGGED_RUN_KEY = ["store_id", "opener"]


def resolve_step_timestamps(
    logged_steps: DataFrame, runs: DataFrame, stores: DataFrame, fallback_zone: str
) -> DataFrame:
    """Return the logged steps of stores absent from ``runs``, with timestamps resolved in the store's time zone.

    ``started_at`` and ``ended_at`` are null where the local timestamp is invalid.
    """
    known_steps = materialize(logged_steps.filter(F.col("step").isin(RUN_STEPS)))
    salt_options = {"salt_by": "line_no", "counted": known_steps}
    unreported_steps = salted_lookup_join(
        known_steps,
        runs.select("store_id").distinct(),
        ["store_id"],
        "left_anti",
        **salt_options,
    )
    timestamps = {
        f"{prefix}_at": from_local_time(f"{prefix}_local", F.col("zone"))
        for prefix in ("started", "ended")
    }
    return with_store_zone(
        unreported_steps, stores, fallback_zone, **salt_options
    ).withColumns(timestamps)


def deduplicate_logged_steps(steps: DataFrame) -> DataFrame:
    """Deduplicate steps. Logs are re-uploaded and may be truncated, so prefer finished steps, then the longest output."""
    order_by = (
        F.isnull("exit_code"),
        F.length("output").desc(),
        F.col("file_id"),
        F.col("line_no"),
    )
    return first_row_per_group(
        steps.filter("started_at IS NOT NULL"), _LOGGED_STEP_KEY, *order_by
    )


def assemble_runs(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Sessionize deduplicated steps into runs, adding ``run_started_at`` and a ``run_id`` not already in ``runs``.

    A step belongs to the previous step's run if it comes later in the job and starts within
    ``MAX_STEP_GAP_SECONDS`` of that step's end. Output is excluded from the sort and joined back at the end.
    """
    steps = materialize(steps)
    order_by = ["started_at", "position"]
    step_metadata = steps.select(
        *_LOGGED_STEP_KEY,
        "ended_at",
        F.array_position(F.lit(RUN_STEPS), F.col("step")).alias("position"),
    )
    with_previous = with_window_measures(
        step_metadata,
        ["store_id"],
        order_by,
        before=NearestNonNull(F.struct("position", "ended_at")),
    )
    is_within_gap = (
        seconds_between("before.ended_at", "started_at") <= MAX_STEP_GAP_SECONDS
    )
    run_start = F.when(
        is_within_gap & (F.col("position") > F.col("before.position")), None
    ).otherwise(F.struct(*order_by))
    sessionized = with_window_measures(
        with_previous.withColumn("opens", run_start),
        ["store_id"],
        order_by,
        opened=NearestNonNull("opens"),
    )
    run_membership = materialize(
        sessionized.select(
            *_LOGGED_STEP_KEY, F.coalesce("opens", "opened").alias("opener")
        )
    )

    with_run_ids = run_membership.join(
        _generate_run_ids(run_membership.select(*_LOGGED_RUN_KEY).distinct(), runs),
        _LOGGED_RUN_KEY,
    )
    run_started_at = F.col("opener.started_at").alias("run_started_at")
    return steps.join(with_run_ids, _LOGGED_STEP_KEY).select(
        *_LOGGED_STEP_KEY, "ended_at", "exit_code", "output", run_started_at, "run_id"
    )


def _generate_run_ids(run_keys: DataFrame, runs: DataFrame) -> DataFrame:
    """Hash each run's store and first step into an ID that is stable across merges. Rehash on collision."""
    run_ids = run_keys.withColumn("run_id", F.xxhash64(*_LOGGED_RUN_KEY))
    for attempt in count(1):
        id_counts = (
            run_ids.select("run_id")
            .union(runs.select("run_id").distinct())
            .groupBy("run_id")
            .count()
        )
        collisions = id_counts.filter("count > 1")
        if collisions.isEmpty():
            return run_ids
        new_run_id = F.when(F.isnull("count"), F.col("run_id")).otherwise(
            F.xxhash64(*_LOGGED_RUN_KEY, F.lit(attempt))
        )
        run_ids = materialize(
            lookup_join(run_ids, collisions, ["run_id"]).select(
                *_LOGGED_RUN_KEY, new_run_id.alias("run_id")
            )
        )
