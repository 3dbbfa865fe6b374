"""Dense text embeddings learnt from a corpus by a truncated SVD of its TF-IDF matrix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.models.shards import as_array_column, as_matrix
from plumbline.models.sparse import SparseRows
from plumbline.models.tfidf import Vocabulary
from plumbline.runtime import materialize

# Extra components beyond those requested, which make the leading ones converge faster.
N_OVERSAMPLES = 32
# Depth of the treeReduce that sums the per-partition products.
TREE_REDUCE_DEPTH = 3


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """A vocabulary and its orthonormal SVD components. ``directions`` has shape (terms, components)."""

    vocabulary: Vocabulary
    directions: np.ndarray

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        text_col: str,
        *,
        terms: int = 5_000,
        dimensions: int = 128,
        n_iterations: int = 4,
        seed: int = 42,
    ) -> LatentSpace:
        """Find the leading right singular vectors by randomised subspace iteration (Halko et al., 2011).

        In each iteration, every task multiplies a terms-by-components basis by its partition's Gram
        matrix. Only these products leave the executors, regardless of the corpus size.
        Components beyond the rank of the matrix are zero.
        """
        vocabulary = Vocabulary.fit(
            documents_df, text_col, terms, pairs=False, sublinear=False
        )
        directions = np.zeros((len(vocabulary.terms), dimensions))
        if not vocabulary.terms:
            return cls(vocabulary, directions)
        tfidf_df = materialize(
            vocabulary.weigh(documents_df, text_col).select("term_nos", "weights")
        )
        sketch = np.random.default_rng(seed).standard_normal(
            (len(directions), dimensions + N_OVERSAMPLES)
        )
        for _ in range(n_iterations):
            basis = np.linalg.qr(sketch).Q
            sketch = _multiply_by_gram_matrix(tfidf_df, np.ascontiguousarray(basis))
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
        rank = min(dimensions, np.count_nonzero(eigenvalues > 1e-12 * eigenvalues[-1]))
        directions[:, :rank] = basis @ eigenvectors[:, ::-1][:, :rank]
        largest_loadings = directions[
            np.abs(directions).argmax(axis=0), np.arange(dimensions)
        ]
        return cls(vocabulary, directions * np.where(largest_loadings < 0, -1, 1))

    @classmethod
    def from_frame(cls, df: DataFrame) -> LatentSpace:
        """Restore a latent space from a DataFrame produced by :meth:`to_frame`."""
        directions = (
            df.select("term_no", "directions")
            .toArrow()
            .sort_by("term_no")["directions"]
        )
        return cls(Vocabulary.from_frame(df.drop("directions")), as_matrix(directions))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise to one row per term, so that new texts can later be embedded in the same space."""
        terms = self.vocabulary.to_frame(spark).toArrow().sort_by("term_no")
        return spark.createDataFrame(
            terms.append_column("directions", as_array_column(self.directions))
        )

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the columns ``n_terms`` (the number of distinct in-vocabulary terms) and ``embedding``."""
        directions = self.directions

        def project(term_nos: pa.Array, weights: pa.Array) -> pa.Array:
            return as_array_column(SparseRows.of(term_nos, weights).times(directions))

        embedding = F.arrow_udf(project, "array<double>")("term_nos", "weights")
        tfidf_df = self.vocabulary.weigh(df, text_col)
        return tfidf_df.select(
            *df.columns,
            F.size("term_nos").alias("n_terms"),
            embedding.alias("embedding"),
        )


def _multiply_by_gram_matrix(tfidf_df: DataFrame, basis: np.ndarray) -> np.ndarray:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            documents = SparseRows.of(batch["term_nos"], batch["weights"])
            total += documents.transposed(len(basis)).times(documents.times(basis))
        yield pa.record_batch({"product": [total.tobytes()]})

    products = tfidf_df.mapInArrow(multiply_partition, "product binary").rdd.map(
        lambda row: np.frombuffer(row.product)
    )
    return products.treeReduce(np.add, TREE_REDUCE_DEPTH).reshape(basis.shape)
