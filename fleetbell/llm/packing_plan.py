"""Plan the bin packing of chunks into sequences. Only a length histogram is needed, so the capacity bounds the cost."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, each holding ``lengths[n]`` chunks of length ``n``."""

    lengths: Counter
    copies: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every chunk once: exact fills first, then best-fit decreasing for the rest.

    Each sequence starts with the longest remaining chunk and is completed with one, two or three chunks found in
    the index of length sums. If three are not enough, more of the longest chunks that fit are added first.
    """
    inventory = _ChunkInventory(histogram, capacity)
    patterns, remaining = [], {}
    while longest := inventory.longest(capacity, Counter()):
        if lengths := _find_exact_fill(inventory, longest, capacity):
            patterns.append(PackingPattern(lengths, inventory.take(lengths)))
        else:
            remaining[longest] = inventory.take(Counter([longest]))
    return patterns + _best_fit_decreasing(remaining, capacity)


class _ChunkInventory:
    """Tracks unassigned chunks. ``_sums[k][n]`` counts the combinations of k available lengths that sum to n."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._sums = np.zeros((4, capacity + 1), np.int64)
        self._sums[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            for n_chunks in (1, 2, 3):
                self._sums[n_chunks, length:] += self._sums[n_chunks - 1, :-length]

    def longest(self, limit: int, reserved: Counter) -> int:
        """Return the longest available length up to ``limit``, excluding ``reserved`` chunks, or 0 if there is none."""
        available_lengths = np.flatnonzero(self.counts[: limit + 1])[::-1]
        return next(
            (
                int(length)
                for length in available_lengths
                if self.counts[length] > reserved[length]
            ),
            0,
        )

    def complements(
        self, gap: int, n_chunks: int, reserved: Counter
    ) -> Iterator[Counter]:
        """Yield ``reserved`` extended by ``n_chunks`` chunks whose lengths sum to ``gap``, most frequent lengths first."""
        if n_chunks == 0:
            yield reserved
        elif self._sums[n_chunks, gap]:
            candidates = np.flatnonzero(
                self._sums[1, : gap + 1] * self._sums[n_chunks - 1, gap::-1]
            )
            available_counts = self.counts[candidates]
            if n_chunks == 2:
                available_counts = np.minimum(
                    available_counts, self.counts[gap - candidates]
                )
            for length in candidates[
                np.lexsort((-candidates, -available_counts))
            ].tolist():
                if self.counts[length] > reserved[length] and length * n_chunks >= gap:
                    yield from self.complements(
                        gap - length, n_chunks - 1, reserved + Counter([length])
                    )

    def take(self, lengths: Counter) -> int:
        """Remove as many copies of a combination as the inventory allows, and return the number removed."""
        copies = int(
            min(self.counts[length] // needed for length, needed in lengths.items())
        )
        for length, needed in lengths.items():
            self.counts[length] -= copies * needed
            if not self.counts[length]:
                for n_chunks in (3, 2, 1):
                    self._sums[n_chunks, length:] -= self._sums[n_chunks - 1, :-length]
        return copies


def _find_exact_fill(
    inventory: _ChunkInventory, first_length: int, capacity: int
) -> Counter | None:
    reserved = Counter([first_length])
    gap = capacity - first_length
    while gap:
        for n_chunks in (1, 2, 3):
            if exact_fill := next(inventory.complements(gap, n_chunks, reserved), None):
                return exact_fill
        if not (length := inventory.longest(gap, reserved)):
            return None
        n_to_add = int(
            min(max(gap // length - 3, 1), inventory.counts[length] - reserved[length])
        )
        reserved[length] += n_to_add
        gap -= n_to_add * length
    return reserved


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing, grouping identical sequences into one pattern."""

    def remaining_capacity(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * count for length, count in pattern.lengths.items()
        )

    sorted_patterns = [PackingPattern(Counter(), sum(histogram.values()))]
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_fit = sorted_patterns.pop(
                bisect_left(sorted_patterns, length, key=remaining_capacity)
            )
            per_sequence = min(remaining_capacity(best_fit) // length, n_remaining)
            copies = min(best_fit.copies, n_remaining // per_sequence)
            n_remaining -= per_sequence * copies
            insort(
                sorted_patterns,
                PackingPattern(
                    best_fit.lengths + Counter({length: per_sequence}), copies
                ),
                key=remaining_capacity,
            )
            if copies < best_fit.copies:
                insort(
                    sorted_patterns,
                    PackingPattern(best_fit.lengths, best_fit.copies - copies),
                    key=remaining_capacity,
                )
    return [pattern for pattern in sorted_patterns if pattern.lengths]
