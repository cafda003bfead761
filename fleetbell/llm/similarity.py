"""Exact Jaccard similarity self-join of documents in the metric space of their shingle sets.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus cannot partition
them. The initial regions are therefore built by prefix filtering on rare shingles, which has no false
negatives:

1. Deduplicate documents with identical shingle sets into a single point.
2. Prune points that have too many unique shingles to reach the threshold with any other point.
3. Assign a pivot to each prefix shingle (one of a point's rarest), and add the points that contain it to that
   pivot's region. Two matching points always share a prefix shingle.
4. Recursively partition regions into Voronoi cells, replicating the points within a triangle-inequality window
   across each boundary (see :mod:`fleetbell.llm.voronoi`): in Spark until they fit in a task, then locally.

Every edge is verified with an exact distance. Only edges that merge separate components are kept.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.functions.columns import integer_divide
from fleetbell.llm import blocks, voronoi
from fleetbell.llm.corpus import (
    ColumnBatch,
    checkpoint,
    keeping_only_its_result,
    map_batches,
    apply_annotations,
)
from fleetbell.llm.shingles import build_shingle_sets
from fleetbell.operators.graphs import connected_components
from fleetbell.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    sparse_lookup_join,
    bloom_prefilter,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SHINGLES_PER_TASK = 250_000

_MAX_SPARK_LEVELS = 3
# A task's cost can be quadratic in its number of points, even when they have few shingles.
_POINTS_PER_BLOCK = 128
# Extra fraction of all shingles to probe for uniqueness, on top of the unique fraction a matching point may have.
_PROBE_MARGIN = 0.1


@keeping_only_its_result
def near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return ``(doc_id, row_key, n_shingles, component_id, group_size, is_first)`` for every document.

    Two documents match if the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component, and is null only if all its ids are.
    ``is_first`` flags that document, with ties broken by ``row_key``. Null texts and texts without words match
    nothing; all others are compared in full and match their duplicate rows. Other columns are ignored, and empty
    input returns no rows. ``shingles_per_task`` limits memory per task and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    doc_points = _assign_points(docs, words, exact_threshold)
    shingle_sets = _recompute_shingle_sets(
        docs, doc_points.filter("may_link").select("point", "digest", "doc_id"), words
    )
    edges = _find_links(
        _build_initial_regions(shingle_sets, exact_threshold),
        shingle_sets,
        exact_threshold,
        shingles_per_task,
    )

    components = connected_components(edges).select(
        F.col("node").alias("point"), "component"
    )
    component = F.coalesce("component", "point").alias("component")
    labelled = checkpoint(
        lookup_join(doc_points, components, ["point"]).select(
            "doc_id", "row_key", "size", component
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    groups = labelled.groupBy("component").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("group_size")
    )
    representative = F.coalesce("leader", sort_key)
    return lookup_join(labelled, groups.filter("group_size > 1"), ["component"]).select(
        "doc_id",
        "row_key",
        F.col("size").cast("bigint").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (representative["row_key"] == F.col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate documents, keeping one copy of the first row in each :func:`near_duplicate_groups` group."""
    groups = near_duplicate_groups(docs, words, threshold)
    duplicate_flags = checkpoint(
        groups.filter("group_size > 1").select("row_key", "is_first").distinct()
    )

    def deduplicate(df: DataFrame, annotation: Column) -> DataFrame:
        first_rows = (
            df.filter(annotation["is_first"])
            .groupBy(annotation["row_key"])
            .agg(F.first(F.struct("*")).alias("row"))
        )
        return df.filter(F.isnull(annotation)).union(first_rows.select("row.*"))

    return apply_annotations(docs, duplicate_flags, deduplicate)


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    return integer_divide(
        F.col("size").cast("bigint") * (threshold.denominator - threshold.numerator),
        threshold.denominator,
    )


@keeping_only_its_result
def _assign_points(docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Return ``(doc_id, row_key, digest, size, point, may_link)`` per document; equal non-empty sets share a point.

    ``may_link`` is true for one row per point, unless the probed shingles already rule out any match.
    """
    probed_sets = build_shingle_sets(docs, words, float(1 - threshold) + _PROBE_MARGIN)
    df = checkpoint(probed_sets.withColumn("row", F.monotonically_increasing_id()))
    digest_groups = (
        df.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("point"), F.count("*").alias("copies"))
    )
    duplicate_digests = checkpoint(digest_groups.filter("copies > 1").drop("copies"))
    df = sparse_lookup_join(df, duplicate_digests, ["digest"]).withColumn(
        "point", F.coalesce("point", "row")
    )

    by_shingle = (
        df.filter("row = point")
        .select("row", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
    )
    unique_shingles = by_shingle.agg(
        F.count("*").alias("holders"), F.min("row").alias("row")
    ).filter("holders = 1")
    unique_counts = unique_shingles.groupBy("row").agg(F.count("*").alias("own"))
    is_candidate = F.expr("row = point AND size > 0") & (
        F.coalesce("own", F.lit(0)) <= _max_missing_shingles(threshold)
    )
    flagged = df.join(unique_counts, "row", "left").withColumn("may_link", is_candidate)
    return flagged.select("doc_id", "row_key", "digest", "size", "point", "may_link")


def _recompute_shingle_sets(
    docs: DataFrame, points: DataFrame, words: int
) -> DataFrame:
    """Return ``(point, size, shingles)``, recomputed from the texts because few candidates remain after pruning."""
    texts = bloom_prefilter(
        docs.select(F.col("doc_id").cast("bigint"), "text"), points, ["doc_id"]
    )
    shingle_sets = (
        build_shingle_sets(texts, words)
        .select("digest", "size", "shingles")
        .dropDuplicates(["digest"])
    )
    return checkpoint(
        shingle_sets.join(points, "digest").select("point", "size", "shingles")
    )


def _build_initial_regions(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(region, point, size, rarity, active)``; matching points share a region where the smaller is active.

    With shingles sorted by ascending frequency, ``position`` is the index of the first one two points share. It
    bounds their overlap and hence the size of a match (``reach``). ``rarity`` is low for central points.
    """
    postings = shingle_sets.select(
        "point", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    shingle_lists = (
        lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("point", "size")
        .agg(sorted_shingles.alias("shared"))
    )
    shingle_lists = shingle_lists.withColumn("own", F.col("size") - F.size("shared"))
    prefix = F.slice(
        "shared",
        1,
        F.greatest(_max_missing_shingles(threshold) - F.col("own") + 1, F.lit(0)).cast(
            "int"
        ),
    )
    prefixes = shingle_lists.select(
        "point", "size", "own", F.posexplode(prefix).alias("rank", "shingle")
    )
    position = (F.col("own") + F.col("rank")).cast("bigint")
    max_combined_size = integer_divide(
        (F.col("size") - position) * (threshold.denominator + threshold.numerator),
        threshold.numerator,
    )
    max_match_size = (max_combined_size - F.col("size")).alias("reach")
    rarity = (F.col("own") / F.col("size")).alias("rarity")
    prefixes = checkpoint(
        prefixes.select("shingle", "point", "size", max_match_size, rarity)
    )

    can_be_smaller = F.col("reach") >= F.col("size")
    pivots = prefixes.filter(can_be_smaller).groupBy("shingle")
    pivots = pivots.agg(
        F.min("point").alias("region"), F.min("size").alias("least_size")
    )
    candidates = lookup_join(prefixes, pivots, ["shingle"], "inner").filter(
        "reach >= least_size AND size >= least_size"
    )
    return checkpoint(
        candidates.groupBy("region", "point", "size", "rarity").agg(
            F.bool_or(can_be_smaller).alias("active")
        )
    )


def _find_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    shingles_per_task: int,
) -> DataFrame:
    """Return enough ``(point, partner)`` edges to connect every matching pair in the given regions."""
    edge_dfs = []
    for levels_left in range(_MAX_SPARK_LEVELS, -1, -1):
        members = checkpoint(_with_block_counts(members, shingles_per_task))
        should_split = (F.col("active_blocks") > 1) & F.lit(levels_left > 0)
        tiles = _gather_tile_members(
            members.filter(~should_split), _assign_tiles, shingle_sets
        )
        tile_edges = map_batches(
            tiles,
            partial(_join_tiles, threshold=threshold),
            "point bigint, partner bigint",
        )
        edge_dfs.append(checkpoint(tile_edges))
        if members.filter(should_split).isEmpty():
            break
        schema = "region bigint, point bigint, size int, rarity double, partner bigint, home int, cells array<int>"
        slices = _gather_tile_members(
            members.filter(should_split), _assign_slices_with_pivots, shingle_sets
        )
        cell_assignments = checkpoint(
            map_batches(slices, partial(_split_slices, threshold=threshold), schema)
        )
        edge_dfs.append(
            cell_assignments.filter("point != partner").select("point", "partner")
        )
        members = cell_assignments.withColumn("cell", F.explode("cells")).select(
            F.xxhash64("region", "cell").alias("region"),
            "point",
            "size",
            "rarity",
            F.expr("cell = home AS active"),
        )
    return reduce(DataFrame.union, edge_dfs)


def _with_block_counts(members: DataFrame, shingles_per_task: int) -> DataFrame:
    """Add each region's active and passive block counts, and drop regions with no pair to compare."""

    def count_blocks(condition: Column) -> Column:
        n_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
        return F.ceil(
            F.greatest(
                n_shingles / shingles_per_task,
                F.count_if(condition) / _POINTS_PER_BLOCK,
            )
        )

    region_counts = members.groupBy("region").agg(
        count_blocks(F.col("active")).alias("active_blocks"),
        count_blocks(~F.col("active")).alias("passive_blocks"),
        F.count("*").alias("members"),
    )
    return lookup_join(
        members,
        region_counts.filter("active_blocks > 0 AND members > 1").drop("members"),
        ["region"],
        "inner",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each active block with every other block in its region. Most regions fit in one tile."""
    active_blocks = F.col("active_blocks")
    passive_blocks = F.col("passive_blocks")
    point_hash = F.xxhash64("point")
    block = F.when(F.col("active"), F.pmod(point_hash, active_blocks)).otherwise(
        F.pmod(point_hash, passive_blocks)
    )
    n_paired_blocks = F.when(
        block < active_blocks, F.greatest(active_blocks, passive_blocks)
    ).otherwise(active_blocks)
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    tile = F.xxhash64("region", F.least(block, "other"), F.greatest(block, "other"))
    return replicated.withColumns({"tile": tile, "pivot": F.lit(None).cast("int")})


def _assign_slices_with_pivots(members: DataFrame) -> DataFrame:
    """Hash-partition each region into slices and replicate its pivots (the most central active members) to each."""
    n_slices = F.col("active_blocks") + F.col("passive_blocks")
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy("rarity", F.xxhash64("point"))
    )
    pivots = (
        members.filter("active")
        .withColumn("pivot", rank)
        .filter(F.col("pivot") <= voronoi.NUM_PIVOTS)
    )
    slice_assignments = members.withColumn(
        "slice", F.pmod(F.xxhash64("point"), n_slices)
    ).unionByName(
        pivots.withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1))),
        allowMissingColumns=True,
    )
    return slice_assignments.withColumn("tile", F.xxhash64("region", "slice"))


def _gather_tile_members(
    members: DataFrame,
    assign_tiles: Callable[[DataFrame], DataFrame],
    shingle_sets: DataFrame,
) -> DataFrame:
    """Join members to their shingles and partition by tile, sorting pivots and central points first in each tile."""
    tile_assignments = assign_tiles(members).select(
        "tile", "region", "point", "rarity", "active", "pivot"
    )
    filtered_sets = bloom_prefilter(shingle_sets, members, ["point"])
    partitioned = lookup_join(
        tile_assignments, filtered_sets, ["point"], "inner"
    ).repartition(get_shuffle_partitions(shingle_sets), "tile")
    return partitioned.sortWithinPartitions("tile", F.asc_nulls_last("pivot"), "rarity")


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks.rebatch_by_key(batches, "tile"):
        _, starts, sizes = np.unique(
            batch["tile"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _join_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[ColumnBatch]:
    for tile in _iter_tiles(batches):
        points = tile["point"].to_numpy()
        partners = points[
            voronoi.join(tile["shingles"], np.asarray(tile["active"]), threshold).labels
        ]
        if (has_edge := points != partners).any():
            yield {"point": points[has_edge], "partner": partners[has_edge]}


def _split_slices(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[ColumnBatch]:
    for tile in _iter_tiles(batches):
        # Deduplicate points, since each pivot also appears as a regular member of one slice.
        tile = tile.take(
            np.sort(np.unique(tile["point"].to_numpy(), return_index=True)[1])
        )
        pivots = np.arange(len(tile) - tile["pivot"].null_count)
        space = voronoi.SetMetricSpace(tile["shingles"], threshold)
        pivot_neighbours, cells = voronoi.split(
            space, np.asarray(tile["active"]), pivots, threshold
        )
        components = voronoi.ConnectedComponents(len(tile))
        for neighbours in pivot_neighbours:
            components.connect(neighbours)
        member_mask, home_mask = (np.array(masks).T for masks in zip(*cells))
        yield {
            **{name: tile[name] for name in ("region", "point", "size", "rarity")},
            "partner": tile["point"].take(components.labels),
            "home": np.where(home_mask.any(axis=1), home_mask.argmax(axis=1), -1),
            "cells": [np.flatnonzero(row) for row in member_mask],
        }
