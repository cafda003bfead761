"""Task-local Voronoi partitioning and similarity join for a region of sets under Jaccard distance.

Two sets are *linked* if their distance is at most the radius, ``1 - threshold``. A region has *active* and
*passive* members, and must connect every linked pair with at least one active member. Splitting a region
around pivots delegates that work to its Voronoi cells without losing any pair.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from fleetbell.llm import blocks

NUM_PIVOTS = 4

# Ensures floating-point error can only widen a distance window. Links are decided with integer arithmetic.
_EPSILON = 1e-9


class SetMetricSpace:
    """Exact Jaccard distances within a list of sets.

    Each set is stored as its symmetric difference from the majority set. This preserves distances and makes
    near-duplicates as sparse as unrelated texts, so inverted index lookups are fast for both.
    """

    def __init__(self, sets: pa.Array, threshold: Fraction) -> None:
        self._threshold = threshold
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        member_ids = blocks.bounds_to_group_ids(blocks.sizes_to_bounds(self._sizes))
        shingle_ids, _ = blocks.factorize(sets.flatten().to_numpy())
        is_majority = 2 * np.bincount(shingle_ids) > len(sets)
        in_majority_set = is_majority[shingle_ids]
        is_missing = np.ones((len(sets), is_majority.sum()), bool)
        is_missing[
            member_ids[in_majority_set],
            (np.cumsum(is_majority) - 1)[shingle_ids[in_majority_set]],
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        member_ids = np.concatenate([member_ids[~in_majority_set], missing_rows])
        shingle_ids = np.concatenate(
            [shingle_ids[~in_majority_set], np.flatnonzero(is_majority)[missing_cols]]
        )
        self._differences = shingle_ids[np.argsort(member_ids, kind="stable")]
        self._difference_sizes = np.bincount(member_ids, minlength=len(sets))
        self._difference_bounds = blocks.sizes_to_bounds(self._difference_sizes)
        self._lists = member_ids[np.argsort(shingle_ids)]
        self._list_sizes = np.bincount(shingle_ids)
        self._list_bounds = blocks.sizes_to_bounds(self._list_sizes)

    def measure(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's distance from ``pivot`` and a mask of the members linked to it."""
        pivot_diff = self._differences[
            self._difference_bounds[pivot] : self._difference_bounds[pivot + 1]
        ]
        postings = self._lists[
            blocks.spread(self._list_bounds[pivot_diff], self._list_sizes[pivot_diff])
        ]
        sym_diff = (
            self._difference_sizes
            + len(pivot_diff)
            - 2 * np.bincount(postings, minlength=len(self._sizes))
        )
        union = (self._sizes + self._sizes[pivot] + sym_diff) // 2
        return (
            sym_diff / union,
            self._threshold.denominator * (union - sym_diff)
            >= self._threshold.numerator * union,
        )


class ConnectedComponents:
    """Disjoint sets of connected members; ``labels`` maps each member to its component's representative."""

    def __init__(self, size: int) -> None:
        self.labels = np.arange(size)

    def connect(self, members: np.ndarray) -> None:
        """Merge the components containing ``members``."""
        labels = self.labels[members]
        if labels.min() < labels.max():
            self.labels[np.isin(self.labels, labels)] = labels.min()

    def together(self, members: np.ndarray) -> bool:
        """Return whether ``members`` already share a component, making further links among them redundant."""
        return np.ptp(self.labels[members]) == 0


def split(
    space: SetMetricSpace, active: np.ndarray, pivots: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Split a region into Voronoi cells; return each pivot's link mask and each cell's member and active masks.

    A member is active in the cell of its nearest pivot. If ``x`` is active at pivot ``p`` and linked to ``y``,
    the triangle inequality puts ``p`` at most two radii farther from ``y`` than the pivot nearest to ``y``. So
    ``y`` is replicated to the cells within that window; if both are active, only one needs to be replicated.

    Pivots are removed, having been compared with every member. The ball around the first pivot is connected
    through it and becomes passive, which keeps the cost linear for a large cluster of near-duplicates. Other
    members within two radii of that pivot become active instead.
    """
    window = 2 * float(1 - threshold) + _EPSILON
    distances, linked = map(np.array, zip(*map(space.measure, pivots)))
    non_pivot = ~np.isin(np.arange(len(active)), pivots)
    near_first_ball = (distances[0] <= window) & ~linked[0]
    active = non_pivot & (active & ~linked[0] | near_first_ball)
    nearest_cell = distances.argmin(axis=0)
    min_dist = distances.min(axis=0)
    return linked, [
        (
            non_pivot & (dist <= min_dist + window) & ~(active & (nearest_cell < cell)),
            active & (nearest_cell == cell),
        )
        for cell, dist in enumerate(distances)
    ]


def join(
    sets: pa.Array, active: np.ndarray, threshold: Fraction
) -> ConnectedComponents:
    """Connect a region's linked pairs, splitting it recursively while that reduces comparisons."""
    components = ConnectedComponents(len(sets))
    regions = [(np.arange(len(sets)), active)]
    while regions:
        members, active = regions.pop()
        if active.any() and not components.together(members):
            regions.extend(
                _join_or_split(
                    SetMetricSpace(sets.take(members), threshold),
                    members,
                    active,
                    components,
                    threshold,
                )
            )
    return components


def _join_or_split(
    space: SetMetricSpace,
    members: np.ndarray,
    active: np.ndarray,
    components: ConnectedComponents,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pivots = np.flatnonzero(active)
    if len(pivots) > NUM_PIVOTS:
        linked, cells = split(
            space, active, pivots[:: len(pivots) // NUM_PIVOTS][:NUM_PIVOTS], threshold
        )
        for neighbours in linked:
            components.connect(members[neighbours])
        if 2 * sum(
            in_cell.sum() * cell_active.sum() for in_cell, cell_active in cells
        ) <= len(members) * len(pivots):
            yield from (
                (members[in_cell], cell_active[in_cell])
                for in_cell, cell_active in cells
            )
            return
    # The region is small or splits poorly: fall back to using every active member as a pivot.
    for pivot in pivots:
        components.connect(members[space.measure(pivot)[1]])
        if components.together(members):
            return
