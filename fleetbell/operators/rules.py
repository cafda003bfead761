"""Validate and apply the manually maintained per-store alert rules."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.keywords import normalize_keyword_array, find_row_keywords
from fleetbell.functions.rendering import keywords_label, timeframe_label
from fleetbell.functions.times import (
    timestamp_literal,
    row_cutoff_ns,
    normalize_unit,
    timezone_or_default,
)
from fleetbell.operators.joins import salted_lookup_join
from fleetbell.operators.messages import (
    filter_inbound,
    filter_non_empty_text,
    deduplicate_messages,
    prefilter_by_store_cutoff,
)


def validate_rules(stores: DataFrame) -> DataFrame:
    """Add ``problem``: the first validation error in a store's rule, or null if the rule is valid."""
    problem = (
        F.when(F.coalesce("webhook_url", F.lit("")) == "", "no_webhook")
        .when(F.isnull(F.get(F.array_compact("keywords"), 0)), "no_keywords")
        .when(F.coalesce("lookback_value", F.lit(-1)) < 0, "bad_value")
        .when(F.isnull(normalize_unit("lookback_unit")), "bad_unit")
    )
    return stores.withColumn("problem", problem)


def filter_valid_rules(stores: DataFrame) -> DataFrame:
    """Return stores with a valid rule."""
    return validate_rules(stores).filter("problem IS NULL")


def filter_invalid_rules(stores: DataFrame) -> DataFrame:
    """Return stores with an invalid rule and their ``problem``. The webhook URL is dropped because it is a secret."""
    return validate_rules(stores).filter("problem IS NOT NULL").drop("webhook_url")


def describe_rules(stores: DataFrame) -> DataFrame:
    """Return each rule's display labels, its validation error, and whether it has a catch-all keyword."""
    has_catch_all = F.exists(
        F.array_compact("keywords"), lambda keyword: F.btrim(keyword, F.lit("%")) == ""
    )
    return validate_rules(stores).select(
        "store_id",
        timeframe_label("lookback_value", "lookback_unit").alias("timeframe_label"),
        keywords_label("keywords").alias("keywords_label"),
        "problem",
        F.coalesce(has_catch_all, F.lit(False)).alias("matches_everything"),
    )


def with_store_zone(
    df: DataFrame,
    stores: DataFrame,
    fallback_zone: str,
    *store_columns: str,
    salt_by: str = "message_id",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add the store's ``zone`` and ``store_columns``, using ``fallback_zone`` for a missing store or unknown zone."""
    per_store = stores.select(
        "store_id",
        timezone_or_default("time_zone", fallback_zone).alias("zone"),
        *store_columns,
    )
    return salted_lookup_join(
        df, per_store, ["store_id"], salt_by=salt_by, counted=counted
    ).fillna({"zone": fallback_zone})


def match_store_keywords(messages: DataFrame, stores: DataFrame) -> DataFrame:
    """Return messages that match their store's keywords, regardless of date, across all valid rules."""
    return (
        _with_store_keyword_hits(messages, filter_valid_rules(stores))
        .filter("size(hits) > 0")
        .select(*messages.columns)
    )


def match_store_rules(
    messages: DataFrame, stores: DataFrame, as_of: datetime
) -> DataFrame:
    """Return messages that match their store's keywords within its lookback window, across all valid rules."""
    cutoff = row_cutoff_ns(
        timestamp_literal(as_of), "lookback_value", normalize_unit("lookback_unit")
    )
    rules = filter_valid_rules(stores).withColumn("cutoff_ns", cutoff)
    with_hits = _with_store_keyword_hits(
        prefilter_by_store_cutoff(messages, rules, timestamp_literal(as_of)),
        rules,
        "cutoff_ns",
    )
    return with_hits.filter("date_ns >= cutoff_ns AND size(hits) > 0").select(
        *messages.columns
    )


def backtest_keywords(messages: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute ``hits``, ``sole_hits`` (matched by no other keyword) and ``last_hit_at`` per store and keyword."""
    hits = _with_store_keyword_hits(messages, stores).select(
        "store_id",
        F.explode("hits").alias("keyword"),
        "received_at",
        (F.size("hits") == 1).alias("sole"),
    )
    configured_keywords = stores.select(
        "store_id", F.explode(normalize_keyword_array("keywords")).alias("keyword")
    )
    return (
        hits.unionByName(configured_keywords, allowMissingColumns=True)
        .groupBy("store_id", "keyword")
        .agg(
            F.count("sole").alias("hits"),
            F.count_if("sole").alias("sole_hits"),
            F.max("received_at").alias("last_hit_at"),
        )
    )


def _with_store_keyword_hits(
    messages: DataFrame, stores: DataFrame, *store_columns: str
) -> DataFrame:
    """Return inbound messages with their store's matching keywords as ``hits``, joining one row per store."""
    rules = stores.select(
        "store_id",
        normalize_keyword_array("keywords").alias("keywords"),
        *store_columns,
    )
    inbound = deduplicate_messages(filter_non_empty_text(filter_inbound(messages)))
    joined = salted_lookup_join(inbound, rules, ["store_id"], "inner", counted=messages)
    return joined.withColumn("hits", find_row_keywords("text", "keywords"))
