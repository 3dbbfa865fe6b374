"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.groups import SkewJoinLookup
from plumbline.runtime import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``root`` for each endpoint of the edges ``(a, b)``. Connected nodes share a root.

    Each iteration repartitions the edges evenly, regardless of node degree, and finds components per partition.
    Each node is then contracted into its lowest-ranked root across all partitions, and self-loops are dropped.
    Ranks are rehashed in every iteration, so even a long chain shrinks geometrically.
    """
    edges = materialize(edges.filter("a != b").select("a", "b").distinct())
    root_mappings = []
    for iteration in count():
        n_edges = edges.count()
        if not n_edges:
            break
        ranks = [
            F.xxhash64(endpoint, F.lit(iteration)).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ]
        partitioned_edges = edges.select("*", *ranks).repartition(
            -(-n_edges // edges_per_task)
        )
        local_roots = partitioned_edges.mapInArrow(
            _find_local_roots, "node long, root long, rank long"
        )
        lookup = SkewJoinLookup(
            local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        root_mappings.append(lookup.table)
        a_relabelled = lookup.join(edges.toDF("node", "other"), ["node"]).selectExpr(
            "other AS node", "root AS other"
        )
        contracted = lookup.join(a_relabelled, ["node"]).filter("root != other")
        edges = materialize(
            contracted.selectExpr(
                "least(root, other) AS a", "greatest(root, other) AS b"
            ).distinct()
        )
    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping in reversed(root_mappings):
        resolved = SkewJoinLookup(roots.toDF("root", "final")).join(
            mapping, ["root"], "left"
        )
        roots = resolved.select("node", F.coalesce("final", "root").alias("root"))
    return roots


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node in its partition-local component."""
    all_batches = list(batches)
    if not all_batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(all_batches)
    )
    # Hashing a single integer is bijective, so each rank uniquely identifies its node.
    ranks, first_indices, inverse = np.unique(
        np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_indices]
    parents = np.arange(len(ranks))
    left, right = inverse.reshape(2, -1)
    while (left != right).any():
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        left, right = parents[left], parents[right]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parents], "rank": ranks[parents]}
    )
