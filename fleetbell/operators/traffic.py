"""Fleet-wide inbound message metrics: keyword hits, reach, templates and arrival delays."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.keywords import find_keywords
from fleetbell.functions.text import template
from fleetbell.functions.times import decode_timestamp, to_utc_date
from fleetbell.interval import SECONDS_PER_UNIT
from fleetbell.operators.messages import filter_inbound_hits, filter_inbound
from fleetbell.sources.schemas import MESSAGE_KEY

SKETCH_SCHEMA = "keyword string, received_day date, sketch binary"

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_PRECISION = 14
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def rollup_keyword_hits(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count distinct matching messages and stores by day, keyword and service, with subtotals at each ``depth``."""
    dimensions = ["received_day", "keyword", "service"]
    matches = (
        _with_keywords(messages, keywords)
        .select(*MESSAGE_KEY, "received_day", "service", "keywords")
        .distinct()
    )
    # Above the keyword level, count each message only under its first keyword so that sums equal distinct counts.
    per_store = (
        matches.select("*", F.posexplode("keywords").alias("place", "keyword"))
        .groupBy(*dimensions, "store_id")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("place") == 0).alias("first_hits"),
        )
    )
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    rollup_counts = per_store.rollup(*dimensions).agg(
        depth.alias("depth"),
        F.when(F.grouping("keyword") == 0, F.sum("hits"))
        .otherwise(F.sum("first_hits"))
        .alias("messages"),
        F.count_distinct("store_id").alias("stores"),
    )
    # A rollup of empty input has no grand total row, so union in a zero total.
    zero_total = messages.sparkSession.sql(
        "SELECT 0 AS depth, 0L AS messages, 0L AS stores"
    )
    return (
        rollup_counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("depth", *dimensions)
        .agg(F.sum("messages").alias("messages"), F.sum("stores").alias("stores"))
    )


def reach_sketches(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog sketch of matching stores per keyword and day. Duplicate rows do not affect a sketch."""
    hits = _with_keywords(messages, keywords).select(
        F.explode("keywords").alias("keyword"), "received_day", "store_id"
    )
    return hits.groupBy("keyword", "received_day").agg(
        F.hll_sketch_agg("store_id", _SKETCH_PRECISION).alias("sketch")
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per keyword and day."""
    return sketches.groupBy("keyword", "received_day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct store counts per keyword, using only the sketches."""
    week_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("received_day"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "keyword",
        "received_day",
        F.hll_sketch_estimate("sketch").alias("stores_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "stores_week"
        ),
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``stores`` per keyword over an inclusive date range, using only the sketches."""
    sketches_in_range = sketches.filter(
        F.col("received_day").between(start_date, end_date)
    )
    return sketches_in_range.groupBy("keyword").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stores")
    )


def find_shared_notices(matches: DataFrame, min_stores: int) -> DataFrame:
    """Return one row per day and template that reached at least ``min_stores`` stores, with its earliest text."""
    with_template = matches.withColumns(
        {"received_day": to_utc_date("received_at"), "template": template("text")}
    )
    per_store = with_template.groupBy("received_day", "template", "store_id").agg(
        F.count("*").alias("messages"),
        F.min(F.struct("received_at", *MESSAGE_KEY, "text")).alias("first"),
        F.max("received_at").alias("last_received_at"),
    )
    notices = per_store.groupBy("received_day", "template").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("stores"),
        F.min("first")["received_at"].alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.min("first")["text"].alias("first_text"),
    )
    return notices.filter(F.col("stores") >= min_stores)


def find_frequent_templates(matches: DataFrame, min_share: float) -> DataFrame:
    """Return templates that account for at least ``min_share`` of all matches, with their match counts."""
    template_counts = matches.groupBy(template("text").alias("template")).agg(
        F.count("*").alias("matches")
    )
    return template_counts.filter(
        F.col("matches") / template_counts.agg(F.sum("matches")).scalar() >= min_share
    )


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate per-service quantiles of the delay, in seconds, between an inbound message's date and its arrival."""
    delay = F.unix_seconds("received_at") - F.unix_seconds(decode_timestamp("date_ns"))
    dated_messages = filter_inbound(messages).filter("date_ns > 0")
    delays = dated_messages.select(
        *MESSAGE_KEY, "service", delay.alias("delay")
    ).distinct()
    percentiles = [50, 90, 99]
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return delays.groupBy("service").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("delay") > SECONDS_PER_UNIT["hour"]).alias("over_one_hour"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def _with_keywords(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    return filter_inbound_hits(messages, keywords).withColumns(
        {
            "received_day": to_utc_date("received_at"),
            "keywords": find_keywords("text", keywords),
        }
    )
