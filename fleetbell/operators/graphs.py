"""Distributed connected components and shortest paths.

Each iteration is materialized to shared storage, which truncates the query plan and limits recomputation
after executor loss to the current iteration. Both algorithms run to convergence, with no iteration limit.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.operators.joins import lookup_join, bloom_prefilter_if_large
from fleetbell.storage import materialize

_NODE_KEY = ["graph", "node"]
_TARGET_KEY = ["graph", "target"]
_MAX_UNMERGED_FRONTIERS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node in a two-column edge list.

    The component ID is its minimum node. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which converge in a few iterations even on long
    chains. Adjacency lists are never collected: each step aggregates the minimum neighbour and joins it back.
    """
    canonical_edges = materialize(
        edges.select(
            F.greatest(*edges.columns).alias("child"),
            F.least(*edges.columns).alias("parent"),
        ).distinct()
    )
    links = canonical_edges.filter("child != parent")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))

    nodes = canonical_edges.select(
        F.explode(F.array("child", "parent")).alias("node")
    ).withColumn("component", F.col("node"))
    members = (
        nodes.union(links).groupBy("node").agg(F.min("component").alias("component"))
    )
    sizes = links.groupBy(F.col("parent").alias("component")).agg(
        (F.count("*") + 1).alias("size")
    )
    return lookup_join(members, sizes, ["component"]).fillna({"size": 1})


def shortest_paths(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Compute the minimum hop count from each node to its graph's goal, across multiple directed graphs.

    Takes distinct ``(graph, source, target)`` edges and one ``(graph, goal)`` per graph, all strings. Returns
    ``(graph, node, goal, hops, next_node)``, where ``next_node`` is the smallest next hop on any shortest
    path. ``hops`` and ``next_node`` are null if the goal is unreachable. Chains of nodes with out-degree 1 are
    first contracted by pointer doubling, so the search needs only one iteration per branching node on a path.
    """
    edges = materialize(lookup_join(edges, goals, ["graph"], "inner"))
    unit_edges = edges.filter("source NOT IN (goal, target)").selectExpr(
        "graph", "source AS node", "target", "1 AS length"
    )
    out_degrees = unit_edges.groupBy(*_NODE_KEY).agg(
        F.min("target").alias("target"), F.count("*").cast("int").alias("length")
    )
    chains = _resolve_chain_ends(materialize(out_degrees.filter("length = 1")))
    branch_edges = materialize(
        _advance_along_chains(
            lookup_join(unit_edges, chains.select(*_NODE_KEY), _NODE_KEY, "left_anti"),
            chains,
        )
    )

    goal_distances = edges.selectExpr("graph", "goal AS node", "0 AS hops").distinct()
    branch_distances = _compute_distances_to_frontier(
        branch_edges, materialize(goal_distances)
    )
    distances = branch_distances.union(
        _extend_paths(chains, branch_distances).select(*_NODE_KEY, "hops")
    )
    best_paths = (
        _extend_paths(unit_edges, distances)
        .groupBy(*_NODE_KEY)
        .agg(F.min(F.struct("hops", "target")).alias("best"))
    )
    nodes = edges.select(
        "graph", F.explode(F.array("source", "target")).alias("node"), "goal"
    ).distinct()
    hops = (
        F.when(F.col("node") == F.col("goal"), 0)
        .otherwise(F.col("best.hops"))
        .alias("hops")
    )
    return nodes.join(best_paths, _NODE_KEY, "left").select(
        *_NODE_KEY, "goal", hops, F.col("best.target").alias("next_node")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = links.groupBy(F.col("child").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return (
        lookup_join(links, min_neighbours, ["parent"])
        .select("child", F.coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = links.groupBy("child").agg(F.min("parent").alias("least"))
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(links, min_neighbours, ["child"], "inner")
        .select(new_child, "least")
        .toDF("child", "parent")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").isEmpty()


def _advance_along_chains(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Extend each edge by the chain edge leaving its target, or flag it as ``arrived`` if there is none."""
    next_edges = chains.selectExpr(
        "graph", "node AS target", "target AS beyond", "length AS further"
    )
    return lookup_join(edges, next_edges, _TARGET_KEY).selectExpr(
        *_NODE_KEY,
        "coalesce(beyond, target) AS target",
        "length + coalesce(further, 0) AS length",
        "beyond IS NULL AS arrived",
    )


def _resolve_chain_ends(chains: DataFrame) -> DataFrame:
    """Resolve the end of each chain by pointer doubling, dropping pointers that are stuck in a cycle."""
    previous_count = None
    unresolved_count = chains.count()
    while unresolved_count and unresolved_count != previous_count:
        chains = materialize(_advance_along_chains(chains, chains))
        previous_count = unresolved_count
        unresolved_count = chains.filter("NOT arrived").count()
    return chains.filter("arrived") if unresolved_count else chains


def _extend_paths(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the edges whose target has a known distance, with the total path length in ``hops``."""
    joined = lookup_join(
        edges, distances.withColumnRenamed("node", "target"), _TARGET_KEY, "inner"
    )
    return joined.withColumn("hops", F.col("hops") + F.col("length"))


def _compute_distances_to_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return ``(graph, node, hops)`` for nodes that reach the frontier. Iterations write only improved distances."""
    frontiers = [frontier]
    while True:
        distances = (
            reduce(DataFrame.union, frontiers)
            .groupBy(*_NODE_KEY)
            .agg(F.min("hops").alias("hops"))
        )
        candidate_edges = bloom_prefilter_if_large(
            edges, frontier.withColumnRenamed("node", "target"), _TARGET_KEY
        )
        tentative_distances = (
            _extend_paths(candidate_edges, frontier)
            .groupBy(*_NODE_KEY)
            .agg(F.min("hops").alias("offer"))
        )
        improved = tentative_distances.join(distances, _NODE_KEY, "left").filter(
            "hops IS NULL OR offer < hops"
        )
        frontier = materialize(improved.selectExpr(*_NODE_KEY, "offer AS hops"))
        if frontier.isEmpty():
            return distances
        frontiers = (
            [*frontiers, frontier]
            if len(frontiers) < _MAX_UNMERGED_FRONTIERS
            else [materialize(distances), frontier]
        )
