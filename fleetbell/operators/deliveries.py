"""Webhook delivery history and its reconciliation with the ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.columns import ColumnOrName, to_column
from fleetbell.functions.times import cutoff_ns, timestamp_literal
from fleetbell.interval import Interval
from fleetbell.operators.joins import salted_lookup_join, bloom_prefilter
from fleetbell.operators.messages import deduplicate_messages
from fleetbell.operators.ordered import match_failures_to_recovery
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.storage import materialize

SUCCESS_STATUSES = range(200, 300)


def succeeded(http_status: ColumnOrName) -> Column:
    """Return whether the HTTP status is 2xx; a null status (no response) counts as a failure."""
    return F.coalesce(
        to_column(http_status).between(SUCCESS_STATUSES[0], SUCCESS_STATUSES[-1]),
        F.lit(False),
    )


def summarize_deliveries(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return ``attempts`` and ``successes`` counts and an ``in_ledger`` flag for each message in either table."""
    posts = attempts.dropDuplicates(["attempt_id"]).select(
        *MESSAGE_KEY, succeeded("http_status").alias("success")
    )
    entries = posts.unionByName(ledger.select(*MESSAGE_KEY), allowMissingColumns=True)
    return entries.groupBy(*MESSAGE_KEY).agg(
        F.count("success").alias("attempts"),
        F.count_if("success").alias("successes"),
        F.bool_or(F.isnull("success")).alias("in_ledger"),
    )


def reconcile_deliveries(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the messages missing from the ledger or not delivered exactly once, each with a ``finding``."""
    successes = F.col("successes")
    in_ledger = F.col("in_ledger")
    finding = (
        F.when(F.col("attempts") == 0, "never_posted")
        .when(successes > 1, "doubled")
        .when(in_ledger, F.when(successes == 0, "lost"))
        .when(successes == 1, "unmarked")
        .otherwise("pending")
    )
    return (
        summarize_deliveries(ledger, attempts)
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )


def undelivered(
    ledger: DataFrame, attempts: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return ledger messages that were never delivered, with their ``earlier_attempts`` and text as ``body``."""
    backlog = materialize(
        summarize_deliveries(ledger, attempts)
        .filter("in_ledger AND successes = 0")
        .select(*MESSAGE_KEY, F.col("attempts").alias("earlier_attempts"))
    )
    texts = bloom_prefilter(
        messages.select(*MESSAGE_KEY, F.col("text").alias("body")), backlog, MESSAGE_KEY
    )
    return backlog.join(deduplicate_messages(texts), MESSAGE_KEY)


def find_webhook_failure_streaks(
    attempts: DataFrame, stores: DataFrame, min_failures: int
) -> DataFrame:
    """Return streaks of at least ``min_failures`` consecutive failed attempts per webhook, across its stores."""
    webhooks = stores.filter("webhook_url != ''").select("store_id", "webhook_url")
    deduped = attempts.dropDuplicates(["attempt_id"])
    posts = salted_lookup_join(
        deduped, webhooks, ["store_id"], "inner", salt_by="attempt_id", counted=attempts
    )
    failures = match_failures_to_recovery(
        posts, ["webhook_url"], "sent_at", "attempt_id", ~succeeded("http_status")
    )
    streaks = failures.groupBy("webhook_url", "recovered_at", "recovered_by").agg(
        F.min_by("attempt_id", F.struct("sent_at", "attempt_id")).alias(
            "first_attempt_id"
        ),
        F.min("sent_at").alias("first_failed_at"),
        F.max("sent_at").alias("last_failed_at"),
        F.count("*").alias("failures"),
        F.count_distinct(*MESSAGE_KEY).alias("alerts"),
    )
    return streaks.filter(F.col("failures") >= min_failures).select(
        "first_attempt_id",
        "webhook_url",
        "first_failed_at",
        "last_failed_at",
        "failures",
        "alerts",
        "recovered_at",
    )


def compare_ledger_with_files(ledger: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Return an ``in_table`` flag and a ``file_lines`` count for each message id in either input."""
    entries = ledger.select(*MESSAGE_KEY, F.lit(True).alias("in_table"))
    return (
        entries.union(file_ids.select(*MESSAGE_KEY, F.lit(False)))
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.bool_or("in_table").alias("in_table"),
            F.count_if(~F.col("in_table")).alias("file_lines"),
        )
    )


def plan_ledger_compaction(
    ledger: DataFrame, messages: DataFrame, retention: Interval, as_of: datetime
) -> DataFrame:
    """Return each ledger entry's number of ``copies`` and its ``action``, 'keep' or 'archive'.

    An entry is archived once no poll at or after ``as_of``, with a lookback of at most ``retention``, can see
    its message. Entries for unknown messages are kept, because the message may arrive late.
    """
    within_retention = F.coalesce(
        F.col("date_ns") >= cutoff_ns(timestamp_literal(as_of), retention), F.lit(False)
    )
    expired = messages.filter(~within_retention).select(
        *MESSAGE_KEY, F.lit(True).alias("expired")
    )
    entries = ledger.select(*MESSAGE_KEY, F.lit(False).alias("expired"))
    return (
        entries.unionByName(expired)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.count_if(~F.col("expired")).alias("copies"),
            F.when(F.bool_or("expired"), "archive").otherwise("keep").alias("action"),
        )
        .filter("copies > 0")
    )
