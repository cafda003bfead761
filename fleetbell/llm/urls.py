"""URL filtering with allow/block rules, falling back to trust and distrust propagation over the host graph.

Uses only built-in Spark functions.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.text import ascii_lower
from fleetbell.llm.corpus import checkpoint
from fleetbell.operators.joins import lookup_join


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains with the prefix ``path``. The verdict is 'allow' or 'block'."""

    verdict: str
    host: str
    path: str


# A host whose name contains one of these words becomes a 'block' seed.
SUSPECT_WORDS = (
    "betting",
    "casino",
    "phishing",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
DAMPING = 0.85
TOLERANCE = 1e-3
MIN_DISTRUST = 0.01

_SCORE_DIGITS = 12
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    min_distrust: float = MIN_DISTRUST,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    The longest matching rule applies, with ties resolved to 'block'. If no rule matches, a page is blocked when its
    host's distrust is at least ``min_distrust`` and exceeds its trust. A host is a seed if rules give most of its
    pages the same verdict, its name contains a suspect word, or ``seeds`` lists it as ``(host, verdict)``. Scores
    are accurate to within ``tolerance * min_distrust``, regardless of the number of seeds.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and is allowed.
    A null ``html`` has no links. Links are deduplicated, and same-host links are ignored. URLs and pages
    are never truncated. Null ids and duplicate pages are evaluated normally, extra columns are
    ignored, and empty input returns no rows.
    """
    parsed = pages.select(
        "page_id",
        *_parse_host_and_path(F.col("url")),
        _extract_linked_hosts(F.col("html")).alias("targets"),
    )
    with_rules = checkpoint(
        parsed.select("*", _find_matching_rule(rules).alias("fit"))
        .select("*", "fit.*")
        .drop("fit")
    )
    valid_pages = with_rules.filter("host != ''")
    edges = checkpoint(
        valid_pages.select(
            F.col("host").alias("source"), F.explode("targets").alias("target")
        )
        .filter("source != target")
        .distinct()
    )
    all_seeds = _derive_seed_hosts(valid_pages, edges, suspect_words)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(ascii_lower("host"), "verdict"))
    scored = lookup_join(
        with_rules,
        compute_host_reputation(edges, all_seeds, tolerance=tolerance * min_distrust),
        ["host"],
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, "block").otherwise("allow")
    ).alias("verdict")
    evaluated = scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )
    return evaluated.fillna(0.0, ["trust", "distrust"])


def compute_host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` as two personalised PageRanks over distinct ``(source, target)`` edges.

    Trust propagates forward from 'allow' seeds while distrust propagates backward from 'block' seeds. Each seed has
    unit mass, so scores do not shrink as the graph grows. A host retains ``1 - damping`` of its incoming mass and
    distributes the rest to its neighbours, if any. Each iteration writes only the residual mass, and iteration stops
    when the total residual for each verdict is at most ``tolerance`` or too small to affect a rounded score.
    The total error across hosts is then below that bound for each verdict, regardless of the number of seeds.
    """
    bidirectional_edges = edges.select(
        F.lit("allow").alias("verdict"), F.col("source").alias("host"), "target"
    ).union(edges.select(F.lit("block"), "target", "source"))
    edge_weights = bidirectional_edges.groupBy("verdict", "host").agg(
        (damping / F.count("*")).alias("share")
    )
    transitions = checkpoint(
        lookup_join(bidirectional_edges, edge_weights, ["verdict", "host"], "inner")
    )

    residuals = [
        checkpoint(
            seeds.select("verdict", "host")
            .dropna()
            .distinct()
            .withColumn("mass", F.lit(1.0))
        )
    ]
    effective_tolerance = max(tolerance, 10.0**-_SCORE_DIGITS)
    while any(
        mass > effective_tolerance
        for mass in _sum_mass_by_verdict(residuals[-1]).values()
    ):
        contributions = lookup_join(
            transitions, residuals[-1], ["verdict", "host"], "inner"
        )
        next_residual = contributions.groupBy(
            "verdict", F.col("target").alias("host")
        ).agg(F.expr("sum(mass * share) AS mass"))
        residuals.append(checkpoint(next_residual))

    def compute_score(verdict: str) -> Column:
        mass = F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0))
        return F.round((1 - damping) * mass, _SCORE_DIGITS)

    by_host = reduce(DataFrame.union, residuals).groupBy("host")
    return by_host.agg(
        compute_score("allow").alias("trust"), compute_score("block").alias("distrust")
    )


def _sum_mass_by_verdict(residual: DataFrame) -> dict[str, float]:
    return dict(residual.groupBy("verdict").sum("mass").collect())


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _extract_linked_hosts(html: Column) -> Column:
    return F.array_distinct(
        F.transform(F.regexp_extract_all(html, F.lit(_LINK_HOST_PATTERN)), ascii_lower)
    )


def _find_matching_rule(rules: Sequence[UrlRule]) -> Column:
    best_match = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block")
    ):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = F.when(
            host_matches & F.col("path").startswith(rule.path), rule_struct
        ).otherwise(best_match)
    return best_match


def _derive_seed_hosts(
    pages: DataFrame, edges: DataFrame, suspect_words: Sequence[str]
) -> DataFrame:
    """Return ``(host, verdict)``. A host that appears only as a link target can still be a seed based on its name."""
    crawled = pages.select("host", "verdict", F.lit(1).alias("pages"))
    by_host = crawled.union(edges.select("target", F.lit(None), F.lit(0))).groupBy(
        "host"
    )
    suspect_pattern = "|".join(map(re.escape, suspect_words)) or "(?!)"
    verdict = F.when(
        F.col("host").rlike(f"(?<![a-z])(?:{suspect_pattern})(?![a-z])"), "block"
    )
    for rule_verdict in ("allow", "block"):
        verdict = verdict.when(
            2 * F.count_if(F.col("verdict") == rule_verdict) > F.sum("pages"),
            rule_verdict,
        )
    return by_host.agg(verdict.alias("verdict"))
