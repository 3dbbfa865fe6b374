"""Tests for SimHash fingerprints, Hamming distance search and connected components against brute force."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64

from plumbline.llm.components import connected_components
from plumbline.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_pairs,
)
from plumbline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from plumbline.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def naive_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def naive_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_skewed_fingerprints():
    """Return a mix of uniformly random fingerprints, a group sharing 40 bits, and a dense cluster."""
    rng = np.random.default_rng(0)
    uniform = rng.integers(-(2**63), 2**63, 1500)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (1500, 3)) * (rng.random((1500, 3)) < 0.8), axis=1
    )
    return np.unique(
        [
            *uniform,
            *(uniform[0] ^ rng.integers(0, 2**24, 1500)),
            *(uniform[1] ^ flip_masks),
        ]
    )


def table(spark, fingerprints):
    return create_local_df(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    ).repartition(3)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(0)
    originals = [
        generate_text(rng, 400, language).split() for language in ("xa", "xb", "xc")
    ]
    rows = [(1000, generate_text(rng, 40_000)), *EDGE_CASE_ROWS]
    for doc_id in range(90):
        words = list(originals[doc_id % 3])
        words[rng.randrange(400)] = "edit"
        rows.append((doc_id, " ".join(words)))
    fingerprints = [naive_simhash(text) for _, text in rows]
    components = naive_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= 2
        ],
    )
    docs_with_ids = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_ids
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )
    assert max(map(len, components.values())) > 5


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_pairs_match_brute_force(spark, distance):
    fingerprints = generate_skewed_fingerprints()
    pair_indices = np.argwhere(
        np.tril(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= distance,
            -1,
        )
    )
    assert set(
        collect_sorted_rows(find_hamming_pairs(table(spark, fingerprints), distance))
    ) == set(map(tuple, fingerprints[pair_indices].tolist()))


def test_variable_thresholds_reduce_candidates_on_skewed_buckets(spark):
    fingerprints = generate_skewed_fingerprints()
    planner = ProbePlanner.fit(table(spark, fingerprints), 2)

    def count_candidates(mask, buckets):
        index = np.sort(fingerprints & mask)
        return (
            np.searchsorted(index, buckets, "right") - np.searchsorted(index, buckets)
        ).sum()

    planned_cost = sum(
        len(p) + count_candidates(p["mask"][0].as_py(), p["bucket"].to_numpy())
        for p in planner.probes(fingerprints)
    )
    assert planned_cost < 0.5 * sum(
        count_candidates(partition.mask, fingerprints & partition.mask)
        for partition in planner.layouts[0]
    )


def test_threshold_allocation_minimises_cost_with_full_recall():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1)
    thresholds, total_cost = allocate_thresholds(list(costs))
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 3), repeat=3)
        if sum(allocation) == 0
    ]
    allocation_costs = [
        sum(
            costs[partition, threshold + 1]
            for partition, threshold in enumerate(allocation)
        )
        for allocation in valid_allocations
    ]
    assert (
        np.allclose(total_cost, np.min(allocation_costs, axis=0))
        and not thresholds.sum(axis=0).any()
    )
    assert np.allclose(
        np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=(0, 1)),
        total_cost,
    )


def test_correlated_bits_share_a_partition():
    parity = np.arange(64) % 2
    groups = group_correlated_bits(np.where(parity[:, None] == parity, -0.8, 0.1), 2)
    assert sorted(groups) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(-1, -n) for n in range(2, 300)]
    edges += [
        (1000 + rng.randrange(200), 2000 + rng.randrange(200)) for _ in range(150)
    ]
    node_roots = collect_sorted_rows(
        connected_components(
            create_local_df(spark, edges * 2, "a long, b long"), links_per_task
        )
    )
    actual = {
        node: frozenset(
            other_node for other_node, other_root in node_roots if other_root == root
        )
        for node, root in node_roots
    }
    assert actual == naive_connected_components(
        {node for edge in edges for node in edge}, edges
    ) and len(actual) == len(node_roots)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    duplicate_text = generate_text(Random(0), 50)
    docs_df = create_documents_df(
        spark,
        [
            *((doc_id, duplicate_text) for doc_id in range(5, 300)),
            (5, duplicate_text),
            (None, duplicate_text.upper()),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "text"),
        [
            (5, duplicate_text),
            EDGE_CASE_ROWS[0],
            *EDGE_CASE_ROWS[3:7],
            EDGE_CASE_ROWS[8],
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
