"""Best-fit decreasing bin packing over a length histogram, using a segment tree of remaining capacities.

The tree finds the best-fitting open bin in O(log capacity) time (Ding et al., 2024). Chunks of equal length
are interchangeable, as are bins with equal free space, so both are processed in batches. The plan is
equivalent to placing chunks one at a time, but its size depends only on the capacity.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``per_bin`` chunks to each of ``n_bins`` bins, starting at ``first_rank`` within a length."""

    length: int
    first_rank: int
    per_bin: int
    first_bin: int
    n_bins: int
    first_offset: int


class OpenBins:
    """Ranges of bins indexed by free space. Each segment tree node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        """Register a range of bins that each have ``free_space`` remaining."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the ``(free_space, bins)`` with the least free space that fits ``length``, or return None."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` chunks of each length to their best-fitting bins, longest first."""
    open_bins = OpenBins(capacity)
    n_opened = 0
    plan = []
    for length in sorted(counts, reverse=True):
        pending = counts[length]
        while pending:
            best_fit = open_bins.take_tightest(length)
            if best_fit is None:
                best_fit = capacity, range(
                    n_opened, n_opened - (-pending // (capacity // length))
                )
                n_opened = best_fit[1].stop
            free_space, bins = best_fit
            # A bin remains the best fit until it cannot hold another chunk of this length.
            per_bin = min(free_space // length, pending)
            n_bins = min(len(bins), pending // per_bin)
            plan.append(
                Placement(
                    length,
                    counts[length] - pending,
                    per_bin,
                    bins.start,
                    n_bins,
                    capacity - free_space,
                )
            )
            open_bins.add(free_space, bins[n_bins:])
            open_bins.add(free_space - per_bin * length, bins[:n_bins])
            pending -= per_bin * n_bins
    return plan
