"""Scalability tests: partition pruning, predicate pushdown, no Python UDFs on the hot path, and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from fleetbell import defaults
from fleetbell.operators import alerts, digests, messages, rules, search
from fleetbell.operators.joins import (
    many_to_many_join,
    lookup_join,
    salted_lookup_join,
    bloom_prefilter,
)
from fleetbell.operators.ordered import RunningSum, with_window_measures
from fleetbell.plans.digests import run_digest_job
from fleetbell.plans.ingest import message_tables_load
from fleetbell.sinks.outbox import DigestOutbox
from fleetbell.sinks.tables import VersionedTable
from fleetbell.sources import host_files
from fleetbell.sources.tables import read_inbox, read_runs, read_table
from fleetbell.streaming.matches import MatchStream
from tests.support import (
    DAY,
    HOUR,
    WEBHOOK_URL,
    write_stream_input,
    at,
    date_ns,
    message,
    collect_sorted_rows,
    settings,
    step,
    store,
)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one hot key holds a third of the rows and every row has the same time."""
    df = spark.range(300_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, 1 + id % 4999) AS key", "0 AS time", "id")


def test_poll_prunes_partitions_and_columns(spark, fleet, out_dir, plan_of):
    message_tables_load(
        spark, fleet(messages=[message(1, -1), message(2, -9 * DAY)]), out_dir
    )
    recent_df = messages.filter_by_lookback(
        read_table(spark, out_dir, "messages"), defaults.LOOKBACK, at(0)
    )
    plan = plan_of(
        messages.find_matches(recent_df, defaults.OUTAGE_KEYWORDS).select("message_id"),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*message_day#\d+ >= 2024-01-30", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_ns,728348400000000000\).*EqualTo\(is_from_me,0",
        plan,
    )
    assert "service" not in re.search("ReadSchema: .*", plan)[0]


def test_single_file_tables_are_validated_without_spark_job(spark, fleet):
    data_dir = fleet()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "reading")
    try:
        read_inbox(spark, data_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("reading") == []


def test_store_rules_push_down_date_filter_per_lookback_bucket(spark, fleet, plan_of):
    data_dir = fleet(
        stores=[store(1), store(2, lookback_value=9, lookback_unit="days")]
    )
    messages_df, stores_df = (
        read_table(spark, data_dir, name) for name in ("messages", "stores")
    )
    plan = plan_of(rules.match_store_rules(messages_df, stores_df, at(0)), "formatted")
    pushed_filters = re.findall("PushedFilters: .*date_ns.*", plan)
    bounds = [
        f"GreaterThanOrEqual(date_ns,{date_ns(-lookback)})"
        for lookback in (HOUR, 9 * DAY)
    ]
    assert pushed_filters and all(
        bound in scan for scan in pushed_filters for bound in bounds
    )


def test_search_batch_pushes_down_widest_date_range(spark, fleet, plan_of, monkeypatch):
    data_dir = fleet(
        search_requests=[(1, 1, at(0), "gas", "2 days"), (2, 1, at(0), "gas", "1 day")]
    )
    plans = []
    monkeypatch.setattr(
        search, "materialize", lambda df: plans.append(plan_of(df, "formatted")) or df
    )
    requests_df = search.parse_requests(read_table(spark, data_dir, "search_requests"))
    search.execute_search_requests(requests_df, read_inbox(spark, data_dir))
    pushed_filters = re.findall("PushedFilters: .*is_from_me.*", "".join(plans))
    assert pushed_filters and all(
        f"GreaterThanOrEqual(date_ns,{date_ns(-2 * DAY)})" in scan
        for scan in pushed_filters
    )


def test_latest_per_sender_applies_partial_group_limit_before_shuffle(skewed, plan_of):
    candidates_df = skewed.selectExpr(
        "key AS store_id",
        "string(key) AS sender",
        "time AS date_ns",
        "id AS message_id",
    )
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial",
        plan_of(alerts.latest_per_sender(candidates_df)),
    )


def test_text_parsing_avoids_python_udfs_and_shuffling_raw_text(spark, fleet, plan_of):
    data_dir = fleet()
    after_shuffle, before_shuffle = plan_of(
        digests.parse_items(read_runs(spark, data_dir))
    ).split("Exchange")
    assert (
        "output#" not in after_shuffle
        and "Python" not in after_shuffle + before_shuffle
    )
    for parse in (
        host_files.ledger_lines,
        host_files.logged_polls,
        host_files.logged_steps,
    ):
        assert not re.search(
            "Exchange|Python", plan_of(parse(read_table(spark, data_dir, "host_files")))
        )


def test_lookup_join_splits_skewed_partitions_between_aggregations_on_join_key(
    spark, skewed, plan_of
):
    with settings(spark, CLUSTER_LIKE_CONF):
        ratios_df = (
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.expr("max(id / count)"))
        )
        ratios_df.collect()
        assert "skew=true" in plan_of(ratios_df)


def test_salted_lookup_join_distributes_hot_key_without_aqe(spark, skewed):
    messages_df = skewed.toDF("store_id", "time", "message_id")
    stores_df = spark.range(4_000).selectExpr("id AS store_id", "id AS setting")
    with settings(spark, {**CLUSTER_LIKE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup_join(messages_df, stores_df, ["store_id"])
        is_correct = F.expr("bool_and(setting <=> if(store_id < 4000, store_id, NULL))")
        partition_stats = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), is_correct)
        )
    assert all(correct for *_, correct in partition_stats)
    assert sum(row_count for _, row_count, _ in partition_stats) == 300_000
    assert max(row_count for _, row_count, _ in partition_stats) < 30_000


def test_many_to_many_join_distributes_output_across_partitions(spark):
    matches_df = spark.range(6_000).selectExpr("if(id < 5990, 0, id) AS key", "id")
    requests_df = spark.range(101).selectExpr(
        "if(id < 100, 0, 5995) AS key", "id AS request"
    )
    joined_df = many_to_many_join(matches_df, requests_df, ["key"], salt_by="id")
    assert joined_df.count() == joined_df.distinct().count() == 5_990 * 100 + 1
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 360_000
    )


def test_running_sum_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, CLUSTER_LIKE_CONF):
        running_sum_df = with_window_measures(
            skewed, ["key"], ["time", "id"], earlier=RunningSum(F.lit(1))
        )
        hot_key_df = running_sum_df.withColumn("task", F.spark_partition_id()).filter(
            "key = 0"
        )
        partition_stats = collect_sorted_rows(
            hot_key_df.groupBy("task").agg(
                F.count("*"), F.expr("bool_and(earlier * 3 = id)")
            )
        )
    assert all(correct for *_, correct in partition_stats)
    assert max(row_count for _, row_count, _ in partition_stats) < 50_000


def test_bloom_prefilter_keeps_all_matches_and_few_false_positives_without_shuffle(
    spark, skewed, plan_of
):
    with settings(spark, CLUSTER_LIKE_CONF):
        filtered_df = bloom_prefilter(skewed, spark.range(0, 300_000, 10), ["id"])
        assert filtered_df.filter("id % 10 = 0").count() == 30_000
        assert filtered_df.count() < 30_300
        assert "BroadcastHashJoin" in plan_of(filtered_df)


def test_stream_deduplicates_input_before_stateful_processing(spark, out_dir, tmp_path):
    MatchStream(spark, out_dir).drain(
        write_stream_input(
            tmp_path / "in", messages=[message(1, 0)] * 50_000 + [message(2, 0)]
        )
    )
    assert (
        spark.read.parquet(
            f"{out_dir}/intake/messages", recursiveFileLookup=True
        ).count()
        == 2
    )


def test_receipts_are_not_broadcast_when_digest_is_undelivered(
    spark, fleet, out_dir, plan_of, monkeypatch
):
    captured_dfs = []
    original_replace = VersionedTable.replace

    def capture_and_replace(table, rows, **progress):
        captured_dfs.append(rows)
        original_replace(table, rows, **progress)

    monkeypatch.setattr(VersionedTable, "replace", capture_and_replace)
    data_dir = fleet(
        command_runs=[
            step(n, "==> Upgrading 1 outdated package:\nphp 1 -> 2") for n in (1, 2)
        ]
    )
    run_digest_job(
        spark,
        data_dir,
        out_dir,
        webhook_url=WEBHOOK_URL,
        transport=lambda post: 200 if post.item == "1" else 503,
    )

    (pending_df,), states_df = (
        captured_dfs,
        DigestOutbox(spark, out_dir, WEBHOOK_URL).states(),
    )
    assert [(row.run_id, row.tries) for row in pending_df.collect()] == [(2, 3)]
    assert sorted((row.run_id, row.state) for row in states_df.collect()) == [
        (1, "delivered"),
        (2, "failed"),
    ]
    assert "BroadcastExchange" not in plan_of(pending_df)
    assert "BroadcastExchange" not in plan_of(states_df)
