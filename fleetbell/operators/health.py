"""Per-machine health metrics for rules, polls, webhook deliveries and upgrades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.operators.deliveries import succeeded
from fleetbell.operators.joins import salted_lookup_join
from fleetbell.operators.rules import validate_rules
from fleetbell.storage import materialize

_EVENT_KINDS = ("poll", "post", "upgrade")


def summarize_machine_health(
    stores: DataFrame, polls: DataFrame, attempts: DataFrame, upgrades: DataFrame
) -> DataFrame:
    """Report each store's rule validation error and, per event kind, its last success and failure count since.

    If there has been no success, all failures are counted. ``upgrades`` must have one row per upgrade step.
    """
    finished_polls = polls.filter("status != 'cut_off'").selectExpr(
        "store_id", "polled_at", "status = 'completed'"
    )
    outcomes = {
        "poll": finished_polls.distinct(),
        "post": attempts.dropDuplicates(["attempt_id"]).select(
            "store_id", "sent_at", succeeded("http_status")
        ),
        "upgrade": upgrades.filter("exit_code IS NOT NULL").selectExpr(
            "store_id", "started_at", "exit_code = 0"
        ),
    }
    poll_events, post_events, upgrade_events = (
        outcomes[kind].select("*", F.lit(kind)) for kind in _EVENT_KINDS
    )
    events = materialize(
        poll_events.union(post_events)
        .union(upgrade_events)
        .toDF("store_id", "at", "good", "kind")
    )

    keys = ["store_id", "kind"]
    last_successes = (
        events.filter("good").groupBy(*keys).agg(F.max("at").alias("last_good"))
    )
    is_unresolved_failure = ~F.col("good") & F.coalesce(
        F.col("at") > F.col("last_good"), F.lit(True)
    )
    aggregations = []
    for kind in _EVENT_KINDS:
        matches_kind = F.col("kind") == kind
        aggregations.append(
            F.max(F.when(matches_kind, F.col("last_good"))).alias(
                f"last_good_{kind}_at"
            )
        )
        aggregations.append(
            F.count_if(matches_kind & is_unresolved_failure).alias(f"failed_{kind}s")
        )
    store_metrics = (
        salted_lookup_join(events, last_successes, keys, salt_by="at", counted=events)
        .groupBy("store_id")
        .agg(*aggregations)
    )

    failure_columns = [f"failed_{kind}s" for kind in _EVENT_KINDS]
    rules = validate_rules(stores).select(
        "store_id", F.col("problem").alias("rule_problem")
    )
    report = rules.join(store_metrics, "store_id", "left").fillna(0, failure_columns)
    return report.withColumn(
        "needs_attention",
        F.isnotnull("rule_problem") | (F.greatest(*failure_columns) > 0),
    )
