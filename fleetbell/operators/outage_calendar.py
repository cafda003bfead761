"""Group fleet-wide notices (announcements, updates and all-clears) into outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.columns import integer_divide
from fleetbell.functions.times import floor_time
from fleetbell.interval import SECONDS_PER_UNIT, Interval
from fleetbell.operators.joins import lookup_join
from fleetbell.operators.ordered import first_row_per_group
from fleetbell.storage import materialize

# A statement is a notice's content without its recipient. Thousands of inboxes receive the same statement.
_STATEMENT_COLUMNS = [
    "utility",
    "place",
    "ticket",
    "stage",
    "starts_at",
    "ends_at",
    "sent_at",
]


def build_calendar_entries(
    notices: DataFrame, max_gap: Interval, max_duration: Interval
) -> DataFrame:
    """Return one row per outage: ``(utility, place, starts_at, ends_at, planned, notices, stores, ticket, restored)``.

    Notices are grouped by place and ticket. A notice without a ticket is assigned to the nearest ticketed outage
    for its place and utility within ``max_gap``, assuming no outage lasts longer than ``max_duration``. The
    remaining notices are sessionized into separate outages, split at gaps longer than ``max_gap``.

    The start time is the most frequently reported one, falling back to the time of the first notice. The end
    time comes from the all-clear, falling back to the latest estimate.
    """
    truncated = materialize(
        notices.select("store_id", *_STATEMENT_COLUMNS).withColumn(
            "sent_at", floor_time("sent_at", 60)
        )
    )
    event_time = F.coalesce(
        "starts_at", F.when(_is_all_clear(), F.col("ends_at")), "sent_at"
    )
    statements = materialize(
        truncated.groupBy(*_STATEMENT_COLUMNS)
        .count()
        .withColumn("about", F.unix_seconds(event_time))
    )

    ticketed = statements.filter("ticket IS NOT NULL")
    unticketed = _with_nearest_ticket(
        statements.filter("ticket IS NULL"), ticketed, max_gap, max_duration
    )
    assigned = ticketed.withColumn("outage", F.col("ticket")).unionByName(
        unticketed.filter("outage IS NOT NULL")
    )
    grouped = assigned.unionByName(
        _with_episode(unticketed.filter("outage IS NULL"), max_gap),
        allowMissingColumns=True,
    )

    restored_at = F.coalesce(
        _deterministic_mode(F.when(_is_all_clear(), F.col("ends_at"))),
        F.min(F.when(_is_all_clear(), event_time)),
    )
    last_estimate = F.max_by(
        "ends_at", F.when(F.isnotnull("ends_at"), F.struct("sent_at", "ends_at"))
    )
    entries = (
        lookup_join(truncated, grouped, _STATEMENT_COLUMNS, "inner")
        .groupBy("place", "outage", "episode")
        .agg(
            _most_common_utility(),
            F.coalesce(
                _deterministic_mode(F.col("starts_at")), F.min(event_time)
            ).alias("starts_at"),
            F.coalesce(restored_at, last_estimate).alias("ends_at"),
            F.bool_or(F.col("stage") == "planned").alias("planned"),
            F.count("*").alias("notices"),
            F.count_distinct("store_id").alias("stores"),
            F.bool_or(_is_all_clear()).alias("restored"),
        )
    )
    output_columns = (
        "utility",
        "place",
        "starts_at",
        "ends_at",
        "planned",
        "notices",
        "stores",
    )
    return entries.select(*output_columns, F.col("outage").alias("ticket"), "restored")


def _with_nearest_ticket(
    unticketed: DataFrame,
    ticketed: DataFrame,
    max_gap: Interval,
    max_duration: Interval,
) -> DataFrame:
    """Add the nearest matching ticket as ``outage``. Joining on place and day limits candidates to nearby outages."""
    median_time = F.percentile_approx("about", 0.5)
    outage_ranges = ticketed.groupBy("place", F.col("ticket").alias("outage")).agg(
        _most_common_utility().alias("known_utility"),
        F.greatest(F.min("about"), median_time - max_duration.seconds).alias("first"),
        F.least(
            F.greatest(F.max("about"), F.max(F.unix_seconds("ends_at"))),
            median_time + max_duration.seconds,
        ).alias("last"),
    )

    def to_epoch_day(seconds: Column) -> Column:
        return integer_divide(seconds, SECONDS_PER_UNIT["day"])

    event_time = F.col("about")
    start = F.col("first")
    end = F.col("last")
    outage_days = outage_ranges.withColumn(
        "day",
        F.explode(
            F.sequence(
                to_epoch_day(start - max_gap.seconds),
                to_epoch_day(end + max_gap.seconds),
            )
        ),
    )
    distance = F.greatest(start - event_time, event_time - end, F.lit(0))
    is_match = (distance <= max_gap.seconds) & F.expr(
        "utility IN (known_utility, 'unnamed') OR known_utility = 'unnamed'"
    )
    candidates = lookup_join(
        unticketed.withColumn("day", to_epoch_day(event_time)),
        outage_days,
        ["place", "day"],
    )
    candidates = candidates.withColumn("outage", F.when(is_match, F.col("outage")))
    nearest = first_row_per_group(
        candidates,
        _STATEMENT_COLUMNS,
        F.isnull("outage"),
        distance,
        F.abs(event_time - start),
        F.col("outage"),
    )
    return materialize(nearest.select(*unticketed.columns, "outage"))


def _with_episode(statements: DataFrame, max_gap: Interval) -> DataFrame:
    """Add the session key ``episode``. Statements are distinct per minute, so windows scale with time, not fleet size."""
    window = Window.partitionBy("utility", "place").orderBy("about")
    is_episode_start = F.coalesce(
        F.col("about") - F.lag("about").over(window) > max_gap.seconds, F.lit(True)
    )
    episode_start = F.max(F.when(is_episode_start, F.col("about"))).over(window)
    return statements.withColumn(
        "episode", F.struct("utility", episode_start.alias("opened"))
    )


def _is_all_clear() -> Column:
    return F.col("stage") == "restored"


def _deterministic_mode(value: Column) -> Column:
    return F.mode(value, deterministic=True)


def _most_common_utility() -> Column:
    return F.coalesce(
        _deterministic_mode(F.nullif("utility", F.lit("unnamed"))), F.lit("unnamed")
    ).alias("utility")
