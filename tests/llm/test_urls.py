import random
import re

import numpy as np
import pytest

from fleetbell.llm import queries
from fleetbell.llm.urls import UrlRule, compute_host_reputation, evaluate_urls
from tests.llm.support import (
    to_multiset,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def page(host, *targets):
    """Build a page row for ``host`` that links to each target. All hosts are synthetic test data."""
    return (
        0,
        f"https://{host}/",
        "".join(
            f'<p><A class="x" HREF="http://{target}/a">link</a>' for target in targets
        ),
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/1?q#f",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/#://org/", "com", "/de/", "com/de/", "block"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
        (
            "http://a.com/fr/" + "x" * 100_000,
            "a.com",
            "/fr/" + "x" * 100_000,
            "com/fr/",
            "allow",
        ),
        ("http:///de/", "", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = table(
        spark, [(None, url, None) for url, *_ in cases], PAGE_SCHEMA
    ).selectExpr("*", "1 AS host", "1 AS verdict")
    evaluated_df = evaluate_urls(with_conflicting_columns(pages), queries.URL_RULES)
    actual = to_multiset(evaluated_df, "host", "path", "rule", "verdict")
    assert sorted(actual.elements(), key=str) == sorted(
        (case[1:] for case in cases), key=str
    )


def test_distrust_propagates_backward_and_trust_forward_along_links(
    spark, written_plans
):
    pages = [
        page("library.org", "Cited.net", "reviewer.net"),
        page("cited.net"),
        page("reviewer.net", "best-casino.net"),
        *[page("farm.net", "best-casino.net", "farm.net")] * 3,
        page("feeder.net", "farm.net"),
        page("listed.net", "victim.net"),
        page("victim.net"),
        (0, "https://long.net/", "<a " + "x " * 200_000 + "><a href=//listed.net>"),
        page("occasinonal.net"),
    ]
    seeds = table(
        spark,
        [("Listed.net", "block"), (None, "block"), ("a.net", None)],
        "host string, verdict string",
    )
    evaluated_df = evaluate_urls(
        table(spark, pages, PAGE_SCHEMA), [UrlRule("allow", "org", "/")], seeds
    )
    blocked_hosts = {
        host
        for host, verdict in to_multiset(evaluated_df, "host", "verdict")
        if verdict == "block"
    }
    assert blocked_hosts == {"farm.net", "feeder.net", "listed.net", "long.net"}
    assert not re.search(
        "Python|Arrow|Pandas",
        "".join([*written_plans, get_physical_plan(evaluated_df)]),
    )


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    pages = table(
        spark,
        [page("feeder.net", "farm.net"), page("farm.net", "best-casino.net")],
        PAGE_SCHEMA,
    )
    seeds = table(
        spark,
        [(f"unrelated{n}.net", "block") for n in range(5000)],
        "host string, verdict string",
    )
    seeded_df = evaluate_urls(pages, [], seeds)
    distrust = {row.host: row.distrust for row in seeded_df.collect()}
    assert distrust == pytest.approx(
        {"farm.net": 0.15 * 0.85, "feeder.net": 0.15 * 0.85**2}
    )
    assert to_multiset(seeded_df) == to_multiset(evaluate_urls(pages, []))


def test_distrust_propagates_enough_hops_for_low_threshold(spark):
    pages = [page(f"farm{n}.net", "best-casino.net") for n in range(1000)]
    pages += [page("feeder.net", "farm0.net"), page("far.net", "feeder.net")]
    evaluated_df = evaluate_urls(
        table(spark, pages, PAGE_SCHEMA), [], min_distrust=1e-5
    )
    assert evaluated_df.where("host = 'far.net'").first().verdict == "block"


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("block", "net", "/"), UrlRule("allow", "net", "/")]
    assert (
        evaluate_urls(table(spark, [page("a.net")], PAGE_SCHEMA), rules).first().verdict
        == "block"
    )


def test_scores_match_exact_pagerank_solution(spark):
    rng = random.Random(2)
    edges = {tuple(rng.sample(range(12), 2)) for _ in range(30)}
    adjacency = np.zeros((12, 12))
    adjacency[tuple(zip(*edges))] = 1
    scores = compute_host_reputation(
        table(
            spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
        ),
        table(
            spark,
            [("0", "allow"), ("1", "allow"), ("2", "block")],
            "host string, verdict string",
        ),
        damping=0.5,
    ).collect()
    for score_column, matrix, seeds in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.5 * transition_matrix.T, 0.5 * np.isin(np.arange(12), seeds)
        )
        actual = np.bincount(
            [int(row.host) for row in scores], [row[score_column] for row in scores], 12
        )
        assert actual == pytest.approx(expected, abs=1e-3)


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    verdicts = to_multiset(queries.url_verdicts(spark, sample_dir), "verdict")
    assert verdicts.keys() == {("allow",), ("block",)}
    assert verdicts.total() == spark.read.parquet(f"{sample_dir}/pages.parquet").count()


def test_empty_table_returns_no_verdicts(spark):
    assert evaluate_urls(table(spark, [], PAGE_SCHEMA), []).collect() == []
