"""Approximate nearest neighbour search using locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.models.shards import as_array_column, as_matrix
from plumbline.operators.matching import (
    COSINE,
    TILE_VECTORS,
    Search,
    best_of,
    search_among,
    search_buckets,
    unit_length,
    without_surplus_copies,
)
from plumbline.runtime import materialize, run_concurrently

# Expected number of target vectors per hash bucket. Larger buckets need fewer hash tables, so less replication.
VECTORS_PER_BUCKET = 8_192
# With fewer hash tables, recall would be too sensitive to the choice of random projections.
MIN_HASH_TABLES = 8


def find_nearest_lsh(
    probes: DataFrame,
    targets: DataFrame,
    search: Search,
    *,
    recall: float = 0.95,
    seed: int = 42,
    bucket_size: int = VECTORS_PER_BUCKET,
    tile_size: int = TILE_VECTORS,
) -> DataFrame:
    """Run an approximate cosine similarity search, comparing only vectors that share a hash bucket.

    A pair with similarity ``search.minimum`` collides with probability ``recall``, and more similar pairs
    collide more often. Returned similarities are exact. Oversized buckets are split into tiles, never
    truncated. A table searched against itself is shuffled once per hash table, not once for each side.
    """
    if search.metric is not COSINE or not 0 < search.minimum < 1:
        raise ValueError(
            "Hashing needs the cosine metric and a minimum similarity between 0 and 1."
        )
    deduped = materialize(without_surplus_copies(targets, search))
    lsh = CrossPolytopeHash.planned(
        deduped.count() / bucket_size, search.minimum, recall, seed
    )

    def hash_vectors(df: DataFrame, *flag_cols: str) -> DataFrame:
        nonzero = df.filter("array_min(vector) != 0 OR array_max(vector) != 0")
        return materialize(
            nonzero.select(
                "id", "vector", *flag_cols, lsh.buckets("vector").alias("buckets")
            )
        )

    if probes is targets:
        flagged = probes.select("id", "vector").join(
            deduped.selectExpr("id", "true AS is_target"), "id", "left"
        )
        hashed = hash_vectors(
            flagged.fillna({"is_target": False}), "is_target"
        ).withColumn("is_probe", F.lit(True))
        return best_of(search_among(hashed, search, tile_size), search)
    hashed_inputs = run_concurrently(
        probes.sparkSession, lambda: hash_vectors(probes), lambda: hash_vectors(deduped)
    )
    return best_of(search_buckets(*hashed_inputs, search, tile_size), search)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH (Andoni et al., 2015).

    Each hash function assigns a vector to a cell: the nearest of ``directions`` random directions
    and their negations. A bucket ID concatenates ``depth`` such hashes, and every vector gets one
    bucket in each of the ``tables`` hash tables.
    """

    directions: int
    depth: int
    tables: int
    seed: int

    @classmethod
    def planned(
        cls, num_buckets: float, cosine: float, recall: float, seed: int
    ) -> CrossPolytopeHash:
        """Create a hash with about ``num_buckets`` buckets per table.

        Uses enough tables for pairs with similarity ``cosine`` to collide with probability ``recall``.
        """
        num_buckets = max(num_buckets, 4)
        depth = math.ceil(math.log(num_buckets, 512))
        directions = math.ceil(num_buckets ** (1 / depth) / 2)
        samples, noise = np.random.default_rng(seed).standard_normal(
            (2, 20_000, directions)
        )
        neighbours = cosine * samples + math.sqrt(1 - cosine**2) * noise
        collision_prob = (
            np.mean(_assign_cells(samples) == _assign_cells(neighbours)) ** depth
        )
        tables = math.ceil(
            math.log(1 - recall) / math.log(max(1 - collision_prob, 1e-9))
        )
        return cls(directions, depth, max(tables, MIN_HASH_TABLES), seed)

    def buckets(self, vector_col: str) -> Column:
        """Return an array of the vector's bucket ID in each hash table. IDs are unique across tables."""

        def hash_batch(batch: pa.Array) -> pa.Array:
            vectors = as_matrix(batch)
            rng = np.random.default_rng(self.seed)
            buckets = np.tile(np.arange(self.tables), (len(vectors), 1))
            for table in np.repeat(np.arange(self.tables), self.depth):
                axes = unit_length(
                    rng.standard_normal((self.directions, vectors.shape[1]))
                )
                buckets[:, table] = buckets[
                    :, table
                ] * 2 * self.directions + _assign_cells(vectors @ axes.T)
            return as_array_column(buckets)

        return F.arrow_udf(hash_batch, "array<bigint>")(vector_col)


def _assign_cells(projections: np.ndarray) -> np.ndarray:
    return np.hstack([projections, -projections]).argmax(axis=1)
