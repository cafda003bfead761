"""Test sliced window scans, graph algorithms, pair counts, set cover and sketches against brute-force results."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetbell.operators import graphs
from fleetbell.operators.companions import find_co_upgrade_groups, find_co_upgrade_pairs
from fleetbell.operators.graphs import connected_components, shortest_paths
from fleetbell.operators.ordered import (
    MIN_SLICE_ROWS_SETTING,
    NearestNonNull,
    RunningSum,
    with_window_measures,
)
from fleetbell.operators.traffic import SKETCH_SCHEMA, estimate_reach_between
from fleetbell.plans.keywords import keyword_suggestions
from fleetbell.plans.outages import outage_reach_approx
from fleetbell.plans.polling import arrival_delay_quantiles
from fleetbell.sinks.tables import VersionedTable
from fleetbell.storage import materialize
from tests.support import DAY, HOUR, at, message, collect_sorted_rows, settings


@pytest.mark.parametrize("min_slice_rows", [1, 1_000_000])
def test_window_measures_match_with_and_without_slicing(spark, min_slice_rows):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"small {n % 50}"]),
            rng.choice([0, 0, n]),
            n,
            n if n % 97 == 0 else None,
        )
        for n in range(1_500)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(row[1:] for row in rows if row[0] == key)
        for index, (_, row_id, _) in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            following = [value for *_, value in group[index + 1 :] if value is not None]
            expected.append(
                (
                    row_id,
                    index,
                    sum(following),
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                )
            )

    with settings(
        spark,
        {MIN_SLICE_ROWS_SETTING: min_slice_rows, "spark.sql.shuffle.partitions": 40},
    ):
        result_df = with_window_measures(
            spark.createDataFrame(rows, "key string, time int, id int, value int"),
            ["key"],
            ["time", "id"],
            earlier=RunningSum(F.lit(1)),
            to_come=RunningSum("value", later=True),
            last=NearestNonNull("value"),
            next=NearestNonNull("value", later=True),
        )
        assert collect_sorted_rows(
            result_df, "id", "earlier", "to_come", "last", "next"
        ) == sorted(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *itertools.pairwise(rng.sample(range(300), 300)),
        *((999, leaf) for leaf in range(400, 600)),
        *(
            (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200))
            for _ in range(110)
        ),
        (5_000, 5_000),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        spark.createDataFrame(edges + edges, "one int, other int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def test_shortest_paths_match_bellman_ford(spark):
    rng = random.Random(5)
    edges = {
        (f"g{size}", *rng.choices("abcdefghéｚ𝔞", k=2))
        for size in range(4, 40)
        for _ in range(size)
    }
    goals = {graph: target for graph, _, target in sorted(edges)}
    best_paths = {(graph, goal): (0, None) for graph, goal in goals.items()}
    for _, (graph, source, target) in itertools.product(range(12), edges):
        if (graph, target) in best_paths:
            candidate = (best_paths[graph, target][0] + 1, target)
            best_paths[graph, source] = min(
                best_paths.get((graph, source), candidate), candidate
            )
    nodes = {(graph, node) for graph, *endpoints in edges for node in endpoints}

    paths_df = shortest_paths(
        spark.createDataFrame(
            sorted(edges), "graph string, source string, target string"
        ),
        spark.createDataFrame(list(goals.items()), "graph string, goal string"),
    )
    assert collect_sorted_rows(paths_df) == sorted(
        (*node, goals[node[0]], *best_paths.get(node, (None, None))) for node in nodes
    )


def test_shortest_paths_converge_in_far_fewer_iterations_than_hops(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    chain_df = spark.range(1_000).selectExpr(
        "'g' AS graph", "string(id + 1) AS source", "string(id) AS target"
    )
    cycle_df = spark.range(50).selectExpr(
        "'g'", "concat('c', id)", "concat('c', (id + 1) % 50)"
    )
    paths_df = shortest_paths(
        chain_df.union(cycle_df), spark.sql("SELECT 'g' AS graph, '0' AS goal")
    )
    expected = {str(n): n for n in range(1_001)} | {f"c{n}": None for n in range(50)}
    assert dict(collect_sorted_rows(paths_df, "node", "hops")) == expected
    assert len(materialized) < 20


@pytest.mark.parametrize("min_shared_runs", [1, 3, 5])
def test_pair_counts_are_exact_when_large_runs_are_handled_separately(
    spark, min_shared_runs
):
    rng = random.Random(6)
    runs = [
        sorted(rng.sample("abcdefghijklmnop", rng.choice([1, 2, 2, 3, 3, 5, 12])))
        for _ in range(30)
    ]
    package_counts = Counter(itertools.chain(*runs))
    pair_counts = Counter(
        pair for run in runs for pair in itertools.combinations(run, 2)
    )
    changes = [
        (run_id, package)
        for run_id, run in enumerate(runs)
        for package in run + run[:1]
    ]
    pairs_df = find_co_upgrade_pairs(
        spark.createDataFrame(changes, "run_id bigint, package string"), min_shared_runs
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (
            a,
            b,
            shared_runs,
            package_counts[a],
            package_counts[b],
            shared_runs * len(runs) / (package_counts[a] * package_counts[b]),
        )
        for (a, b), shared_runs in pair_counts.items()
        if shared_runs >= min_shared_runs
    )


def test_co_upgrade_pairs_avoid_pair_explosion_on_bulk_upgrades(spark):
    """Enumerating all pairs in either large run would produce over a billion rows."""
    bulk_df = spark.range(100_000).selectExpr(
        "id % 2 AS run_id", "string(id div 2) AS package"
    )
    changes_df = bulk_df.union(
        spark.createDataFrame([(2, "7"), (2, "8")], bulk_df.schema)
    )
    assert collect_sorted_rows(find_co_upgrade_pairs(changes_df, 3)) == [
        ("7", "8", 3, 3, 3, 1.0)
    ]


def test_co_upgrade_groups_avoid_pair_explosion_on_recurring_bulk_upgrades(spark):
    bulk_df = spark.range(150_000).selectExpr(
        "id % 3 AS run_id", "string(id div 3) AS package"
    )
    groups_df = (
        find_co_upgrade_groups(bulk_df, 3, 40)
        .groupBy("group_package", "group_size")
        .count()
    )
    assert collect_sorted_rows(groups_df) == [("0", 50_000, 50_000)]


def test_keyword_suggestions_match_greedy_set_cover(spark, fleet):
    rng = random.Random(7)
    outage_words = [
        "Blackout",
        "outage",
        "TAPS",
        "offline",
        "dry",
        "interrupted",
        "coupé",
    ]
    outage_words += [f"word{letter}" for letter in "abcdefghij"]
    samples = [
        (" ".join(rng.sample(outage_words, 2)) + rng.choice([" today", "4you", ""]), 1)
        for _ in range(120)
    ]
    samples += (
        [("lunch today", 0)] * 30
        + [("offline shop", 0)] * 9
        + [("outage film", 0), ("rarely", 1), ("no", 1)]
    )
    token_sets = [set(re.findall("[a-z]{4,}", text.lower())) for text, _ in samples]
    word_counts = Counter(itertools.chain(*token_sets))
    outage_counts = Counter(
        word
        for tokens, (_, is_outage) in zip(token_sets, samples)
        for word in tokens
        if is_outage
    )
    candidates = sorted(
        word
        for word in word_counts
        if word_counts[word] >= 3 and outage_counts[word] * 10 >= word_counts[word] * 9
    )
    uncovered = [
        tokens
        for tokens, (text, is_outage) in zip(token_sets, samples)
        if is_outage and "interrupted" not in text
    ]
    expected = []
    for rank in range(1, 11):
        word = max(
            candidates,
            key=lambda candidate: sum(candidate in tokens for tokens in uncovered),
        )
        previous_count, uncovered = len(uncovered), [
            tokens for tokens in uncovered if word not in tokens
        ]
        expected.append((rank, word, previous_count - len(uncovered), len(uncovered)))

    samples += [(None, 1), ("blackout", None)]
    messages = [
        message(message_id, 0, text) for message_id, (text, _) in enumerate(samples)
    ]
    labels = [
        (1, message_id, is_outage) for message_id, (_, is_outage) in enumerate(samples)
    ]
    data_dir = fleet(messages=messages + messages[:40], message_labels=labels)
    assert collect_sorted_rows(keyword_suggestions(spark, data_dir)) == expected


def test_reach_is_estimated_from_sketches_merged_across_runs(spark, fleet, out_dir):
    stores_by_day = {
        0: range(6_000),
        1: range(3_000, 9_000),
        6: range(1),
        7: range(20_000, 20_010),
    }
    messages = [
        message(day, day * DAY, store=store)
        for day, stores in stores_by_day.items()
        for store in stores
    ]
    outage_reach_approx(spark, fleet(messages=messages[:8_000]), out_dir)
    estimates = collect_sorted_rows(
        outage_reach_approx(spark, fleet(messages=messages[5_000:]), out_dir)
    )

    def approx_reach(days):
        return pytest.approx(
            len(set().union(*(stores_by_day.get(day, ()) for day in days))),
            rel=0.05,
            abs=2,
        )

    assert estimates == [
        (
            "interrupted",
            at(day * DAY).date(),
            approx_reach([day]),
            approx_reach(range(day - 6, day + 1)),
        )
        for day in stores_by_day
    ]
    sketches_df = VersionedTable(
        spark, f"{out_dir}/reach_sketches", SKETCH_SCHEMA
    ).read()
    assert collect_sorted_rows(
        estimate_reach_between(sketches_df, at(0).date(), at(30 * DAY).date())
    ) == [("interrupted", approx_reach(range(31)))]


def test_delay_quantiles_are_within_rank_error_tolerance(spark, fleet):
    count = 20_000
    delays = random.Random(8).sample(range(1, count + 1), count)
    messages = [message(delay, 0.9, received=delay + 0.1) for delay in delays]
    edge_cases = [
        message(-1, 5, received=0, service=None),
        message(-2, 0, date_ns=0),
        message(-3, 0, is_from_me=1),
    ]
    null_service_row, sms_row = collect_sorted_rows(
        arrival_delay_quantiles(
            spark, fleet(messages=messages + messages[:1] * count + edge_cases)
        )
    )
    assert null_service_row == (None, 1, 0, -5, -5, -5)
    expected_quantiles = [
        pytest.approx(probability * count, abs=0.002 * count)
        for probability in (0.5, 0.9, 0.99)
    ]
    assert sms_row == ("SMS", count, count - HOUR, *expected_quantiles)
