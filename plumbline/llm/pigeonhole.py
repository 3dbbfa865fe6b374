"""Exact Hamming search among 64-bit fingerprints by the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and give each a threshold, -1 meaning that it is skipped. If the
thresholds sum to ``max_distance - m + 1``, any two fingerprints within ``max_distance`` are within the
threshold in some partition. Each fingerprint uses the thresholds with the lowest estimated cost,
which avoids probing skewed buckets. It also chooses among *layouts* of 1 to ``max_distance + 1``
partitions. The single-partition layout looks up each possible neighbour directly, which bounds the work
per fingerprint regardless of cluster density.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.tasks import broadcast_with_class

BITS = 64
MAX_SUPPORTED_DISTANCE = 4
# Bucket sizes are estimated from a per-partition histogram with at most 2**MAX_CELL_BITS cells.
MAX_CELL_BITS = 18
PROBES_PER_BATCH = 1 << 18


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def group_correlated_bits(correlation: np.ndarray, n_groups: int) -> list[list[int]]:
    """Split the bits into groups of nearly equal size, greedily adding the most correlated unassigned bit to each.

    This concentrates the redundancy in a few partitions and keeps the others selective.
    """
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned = list(range(BITS))
    groups = []
    for remaining_groups in range(n_groups, 0, -1):
        size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                int(abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds with full recall and their total cost, using dynamic programming.

    ``costs[partition][threshold + 1, query]`` covers the thresholds from -1 to the maximum distance. The
    returned thresholds are indexed by ``[partition, query]``.
    """
    n_levels, n_queries = costs[0].shape
    # min_costs[n] is the minimum cost of allocating a budget of n to the partitions so far; threshold t uses t + 1.
    min_costs, choices = costs[0], [
        np.repeat(np.arange(n_levels)[:, None], n_queries, axis=1)
    ]
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    thresholds = []
    remaining = np.full(n_queries, n_levels - 1)
    for choice in reversed(choices):
        allocated = choice[remaining, np.arange(n_queries)]
        thresholds.insert(0, allocated - 1)
        remaining = remaining - allocated
    return np.array(thresholds), min_costs[-1]


@dataclass(frozen=True)
class Partition:
    """A subset of bit positions. Fingerprints that match on these bits share a bucket."""

    bits: tuple[int, ...]

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed 64-bit integer."""
        return int(np.uint64(sum(1 << bit for bit in self.bits)).view(np.int64))

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips at most ``threshold`` of the partition's bits."""
        subsets = (
            subset
            for size in range(threshold + 1)
            for subset in combinations(self.bits, size)
        )
        return np.array(
            [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
        ).view(np.int64)

    def cells(self, fingerprints: np.ndarray, cell_bits: int) -> np.ndarray:
        """XOR-fold the partition's bits into histogram cell indices, so flipping one bit flips one index bit."""
        cells = np.zeros(len(fingerprints), np.int64)
        for i, bit in enumerate(self.bits):
            cells ^= (fingerprints >> bit & 1) << i % cell_bits
        return cells

    def cost_table(self, histogram: np.ndarray, max_distance: int) -> np.ndarray:
        """Return the probe count plus the estimated candidate count, indexed by ``[threshold + 1, cell]``.

        Bucket size is estimated as a uniform share of the fingerprints, plus any excess in the bucket's
        histogram cell beyond random variation.
        """
        mean = histogram.mean()
        cells = np.arange(len(histogram))
        excess_counts = np.zeros((max_distance + 1, len(histogram)))
        if len(self.bits) < BITS:
            excess_counts[0] = np.maximum(histogram - mean - 4 * np.sqrt(mean), 0)
            for i in range(len(self.bits)):
                excess_counts[1:] += excess_counts[
                    :-1, cells ^ 1 << i % (len(cells).bit_length() - 1)
                ]
        n_probes = np.cumsum(
            [comb(len(self.bits), distance) for distance in range(max_distance + 1)]
        )
        costs = excess_counts.cumsum(axis=0) + n_probes[:, None] * (
            1 + histogram.sum() / 2.0 ** len(self.bits)
        )
        return np.vstack([np.zeros(len(histogram)), costs]).astype(np.float32)


@dataclass(frozen=True)
class ProbePlanner:
    """Cost-based planner for bucket probes, holding the candidate layouts and a cost table per partition."""

    layouts: list[list[Partition]]
    costs: dict[Partition, np.ndarray]
    cell_bits: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> ProbePlanner:
        """Measure bit correlations and bucket sizes over all fingerprints; only fixed-size sums are collected."""
        count, correlation = _compute_bit_correlation(fingerprints)
        layouts = [
            [
                Partition(tuple(bits))
                for bits in group_correlated_bits(correlation, n_partitions)
            ]
            for n_partitions in range(max_distance + 1, 0, -1)
        ]
        partitions = sum(layouts, [])
        cell_bits = min(max(count.bit_length() - 3, 4), MAX_CELL_BITS)
        histograms = _compute_histograms(fingerprints, partitions, cell_bits)
        costs = {
            part: part.cost_table(counts, max_distance)
            for part, counts in zip(partitions, histograms)
        }
        return cls(layouts, costs, cell_bits)

    def thresholds(self, queries: np.ndarray) -> dict[Partition, np.ndarray]:
        """Return each query's threshold per partition, with -1 for partitions outside its lowest-cost layout."""
        plans = [
            allocate_thresholds(
                [
                    self.costs[part][:, part.cells(queries, self.cell_bits)]
                    for part in layout
                ]
            )
            for layout in self.layouts
        ]
        best_layout = np.argmin([cost for _, cost in plans], axis=0)
        return {
            part: np.where(best_layout == layout_index, thresholds, -1)
            for layout_index, (layout, plan) in enumerate(zip(self.layouts, plans))
            for part, thresholds in zip(layout, plan[0])
        }

    def probes(self, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of the buckets to probe for each query."""
        for part, thresholds in self.thresholds(queries).items():
            for threshold in np.unique(thresholds[thresholds >= 0]):
                selected = queries[thresholds == threshold]
                flips = part.flips(threshold)
                for chunk in np.array_split(
                    selected, -(-len(selected) * len(flips) // PROBES_PER_BATCH)
                ):
                    buckets = ((chunk & part.mask)[:, None] ^ flips).ravel()
                    masks = np.full(len(buckets), part.mask)
                    yield pa.record_batch(
                        {
                            "mask": masks,
                            "bucket": buckets,
                            "a": np.repeat(chunk, len(flips)),
                        }
                    )


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a > b`` within Hamming distance ``max_distance``, possibly with duplicates.

    The fingerprints must be distinct, which bounds each one's neighbours by the number of possible bit flips.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}.")
    values = fingerprints.select("fingerprint")
    planner = ProbePlanner.fit(values, max_distance)
    planner_bc = broadcast_with_class(planner)
    probes = values.mapInArrow(
        lambda batches: (
            out
            for batch in batches
            for out in planner_bc.value.probes(batch["fingerprint"].to_numpy())
        ),
        "mask long, bucket long, a long",
    )
    masks = F.array(*(F.lit(part.mask).cast("long") for part in planner.costs))
    index = (
        values.toDF("b")
        .withColumn("mask", F.explode(masks))
        .withColumn("bucket", F.expr("b & mask"))
    )
    candidates = probes.join(index, ["mask", "bucket"])
    return candidates.filter(f"a > b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def _compute_bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = bit_matrix(values).astype(float)
        return np.append(bits.T @ bits, len(values)).astype(np.int64)

    *cooccurrences, count = _sum_over_batches(
        fingerprints, count_cooccurrences, BITS * BITS + 1
    )
    joint_probs = np.reshape(cooccurrences, (BITS, BITS)) / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    return int(count), np.divide(
        covariance, scale, out=np.zeros_like(scale), where=scale > 0
    )


def _compute_histograms(
    fingerprints: DataFrame, partitions: list[Partition], cell_bits: int
) -> np.ndarray:
    def count_by_cell(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(p.cells(values, cell_bits), minlength=1 << cell_bits)
                for p in partitions
            ]
        )

    return _sum_over_batches(
        fingerprints, count_by_cell, len(partitions) << cell_bits
    ).reshape(len(partitions), -1)


def _sum_over_batches(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting count vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"slot": np.flatnonzero(totals), "n": totals[totals > 0]})

    sums = (
        fingerprints.mapInArrow(compute_partial_sums, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return totals
