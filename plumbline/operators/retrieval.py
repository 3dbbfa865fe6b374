"""Batch document retrieval by keyword or semantic search.

Hits have columns ``(id, match_id, rank, similarity)``, where ``id`` is the query and ``match_id`` the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.text import lower_case
from plumbline.models.sparse import SparseRows
from plumbline.models.tfidf import Vocabulary
from plumbline.operators.groups import union_tables
from plumbline.operators.matching import MATCH_SCHEMA, TILE_VECTORS, Search, best_of
from plumbline.runtime import materialize

HITS_PER_QUERY = 5
# Maximum number of query term weights per task (12 MB).
WEIGHTS_PER_BLOCK = 1_000_000
QUERIES_PER_BATCH = 64


def keyword_search(
    queries: DataFrame,
    corpus: DataFrame,
    top_k: int = HITS_PER_QUERY,
    vocab_size: int = 10_000,
    block_weights: int = WEIGHTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top documents by TF-IDF cosine similarity. Both inputs have columns ``(id, text)``.

    The vocabulary is fitted on both the corpus and the queries, and ties are broken by lowest id. Each
    task scores its documents against a block of queries and outputs only ``top_k`` hits per query.
    Documents are shuffled only if the queries contain more than ``block_weights`` terms in total.
    """
    queries, corpus = queries.select(
        "id", lower_case("text").alias("text")
    ), corpus.select("id", "text")
    vocabulary = Vocabulary.fit(
        corpus.union(queries), "text", vocab_size, pairs=True, sublinear=False
    )
    query_vectors, doc_vectors = (
        vocabulary.weigh(df, "text").drop("text", "counts") for df in (queries, corpus)
    )
    query_vectors = materialize(query_vectors)
    n_blocks = query_vectors.agg(
        F.expr(f"coalesce(sum(size(weights) + 1), 0) div {block_weights} + 1")
    ).first()[0]
    if n_blocks > 1:
        return best_of(
            _search_in_blocks(
                query_vectors, n_blocks, doc_vectors, corpus.count(), top_k
            ),
            Search(top_k),
        )
    query_table = query_vectors.toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_hit_batches(query_table, batch, top_k)

    candidates = doc_vectors.mapInArrow(search_partition, MATCH_SCHEMA)
    return best_of(candidates, Search(top_k))


def compare_methods(hits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the hits of several retrieval methods for comparison.

    Adds ``method``, ``mean_similarity`` (per query and method) and ``in_both`` (whether another
    method returned the same document).
    """
    return union_tables("method", hits).selectExpr(
        "*",
        "avg(similarity) OVER (PARTITION BY id, method) AS mean_similarity",
        "count(*) OVER (PARTITION BY id, match_id) > 1 AS in_both",
    )


def _search_in_blocks(
    queries: DataFrame,
    n_blocks: int,
    documents: DataFrame,
    n_documents: int,
    top_k: int,
) -> DataFrame:
    """Search every combination of query block and document tile."""
    bucket_counts = {"block": n_blocks, "tile": n_documents // TILE_VECTORS + 1}

    def replicate_and_bucket(df: DataFrame, key: str, replica_key: str) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"explode(sequence(0L, {bucket_counts[replica_key] - 1})) AS {replica_key}",
        )
        return replicated.selectExpr(
            "*",
            f"pmod(xxhash64(id), {bucket_counts[key]}) AS {key}",
            f"{key == 'block'} AS is_query",
        )

    def search_group(group: pa.Table) -> pa.Table:
        is_query = np.asarray(group["is_query"])
        query_block = group.filter(is_query)
        doc_tile = group.filter(~is_query)
        hit_batches = [
            hits
            for batch in doc_tile.to_batches()
            for hits in _iter_hit_batches(query_block, batch, top_k)
        ]
        return pa.Table.from_batches(hit_batches) if hit_batches else pa.table({})

    combined = replicate_and_bucket(queries, "block", "tile").unionByName(
        replicate_and_bucket(documents, "tile", "block")
    )
    return combined.groupBy(*bucket_counts).applyInArrow(search_group, MATCH_SCHEMA)


def _iter_hit_batches(
    queries: pa.Table, documents: pa.RecordBatch, top_k: int
) -> Iterator[pa.RecordBatch]:
    documents = documents.sort_by("id")
    doc_matrix = SparseRows.of(documents["term_nos"], documents["weights"])
    for batch in queries.combine_chunks().to_batches(QUERIES_PER_BATCH):
        query_matrix = SparseRows.of(batch["term_nos"], batch["weights"])
        query_indices = np.arange(len(batch))
        terms, term_indices = np.unique(query_matrix.columns, return_inverse=True)
        weights = np.zeros((len(terms), len(batch)))
        weights[term_indices, query_matrix.rows] = query_matrix.values
        similarities = doc_matrix.with_columns(terms).times(weights)
        rounded_scores = np.rint(similarities * 1e9)
        for rank in range(1, min(top_k, len(documents)) + 1):
            best_indices = rounded_scores.argmax(axis=0)
            rounded_scores[best_indices, query_indices] = -1
            ranks = np.full(len(batch), rank, np.int32)
            hits = [
                batch["id"],
                documents["id"].take(best_indices),
                ranks,
                similarities[best_indices, query_indices],
            ]
            yield pa.record_batch(hits, ["id", "match_id", "rank", "similarity"])
