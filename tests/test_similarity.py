"""Test vector search against brute-force results."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from plumbline.models.shards import as_array_column
from plumbline.operators.hashing import CrossPolytopeHash
from plumbline.operators.rebalancing import generate_smote_samples
from plumbline.runtime import create_local_df
from tests.support import collect_sorted_rows


def generate_clustered_vectors(count, seed):
    """Generate noisy clusters in which about a third of the vectors are identical and a few are zero."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, count)] + rng.normal(0, 0.5, (count, 16))
    vectors[::3], vectors[1::50] = centres[0], 0
    return vectors.astype(np.float32).astype(float)


def table(spark, vectors):
    return create_local_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<float>"
    ).repartition(3)


def block(vectors):
    return pa.table(
        {
            "id": np.arange(len(vectors)),
            "vector": as_array_column(vectors.astype(np.float32)),
        }
    )


def naive_nearest_neighbours(queries, targets, search):
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(targets, axis=1)
    )
    for query_id, cosines in enumerate(
        queries @ targets.T / np.maximum(norm_products, 1e-300)
    ):
        ranked_ids = [
            target_id
            for target_id in np.argsort(-cosines.round(9), kind="stable")
            if not (search.exclude_self and target_id == query_id)
        ]
        for rank, target_id in enumerate(ranked_ids[: search.count], 1):
            if cosines[target_id] >= search.minimum:
                yield query_id, int(target_id), rank, float(cosines[target_id])


@pytest.mark.parametrize("buckets", [10, 5_000])
def test_lsh_meets_target_recall_at_similarity_threshold(spark, buckets):
    bases = np.linalg.qr(np.random.default_rng(5).normal(size=(1000, 64, 2))).Q
    pairs = np.vstack([bases[:, :, 0], bases @ [0.75, (1 - 0.75**2) ** 0.5]])
    lsh = CrossPolytopeHash.planned(buckets, cosine=0.75, recall=0.95, seed=1)
    bucket_sets = [
        set(bucket_ids)
        for _, bucket_ids in sorted(
            table(spark, pairs).select("id", lsh.buckets("vector")).collect()
        )
    ]
    assert (
        np.mean([bool(a & b) for a, b in zip(bucket_sets[:1000], bucket_sets[1000:])])
        >= 0.93
    )


def test_smote_interpolates_between_nearest_neighbours(spark):
    vectors = generate_clustered_vectors(400, 1)
    labelled_df = table(spark, vectors).selectExpr("*", "int(id >= 40) AS label")
    samples = collect_sorted_rows(generate_smote_samples(labelled_df))
    assert [row[:2] for row in samples] == [
        (sample_no, 0) for sample_no in range(1, 321)
    ]
    for _, _, base, neighbour, gap, vector in samples:
        distances = np.linalg.norm(vectors[:40] - vectors[base], axis=1)
        assert (
            neighbour != base and distances[neighbour] <= np.sort(distances)[5] + 1e-9
        )
        assert np.allclose(
            vector, vectors[base] + gap * (vectors[neighbour] - vectors[base])
        )
    assert len({row[2] for row in samples}) > 36 and np.mean(
        [row[4] for row in samples]
    ) == pytest.approx(0.5, abs=0.06)
    assert (
        collect_sorted_rows(generate_smote_samples(labelled_df.repartition(2)))
        == samples
    )


@pytest.mark.parametrize(("minority", "made"), [(0, 0), (1, 0), (2, 6), (5, 0)])
def test_smote_requires_two_minority_rows_and_class_imbalance(spark, minority, made):
    labelled_df = table(spark, generate_clustered_vectors(10, 1)).selectExpr(
        "*", f"int(id < {minority}) AS label"
    )
    assert generate_smote_samples(labelled_df).count() == made
