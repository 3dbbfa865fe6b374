"""Keyword and semantic search over posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.arrays import is_valid_vector
from plumbline.functions.text import clean_text, hash_tokens
from plumbline.models.latent_space import LatentSpace
from plumbline.operators.hashing import find_nearest_lsh
from plumbline.operators.matching import Search
from plumbline.operators.moderation import SIMILARITY_THRESHOLD
from plumbline.operators.retrieval import (
    HITS_PER_QUERY,
    compare_methods,
    keyword_search,
)
from plumbline.operators.similarity import nearest
from plumbline.plans.posts.corpus import (
    VECTOR_SIZE,
    clean_posts,
    load_posts,
    post_clean_text,
    read_vectors,
)
from plumbline.runtime import broadcast_if_small, materialize, run_concurrently
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import SEARCH_QUERIES
from plumbline.sources.tables import read_table

WORD_BUCKETS = 16_384
_HIT_COLUMNS = ("id AS query_id", "rank", "match_id AS post_id", "similarity")


def post_keyword_search(
    spark: SparkSession, source: str, *, count: int = HITS_PER_QUERY
) -> DataFrame:
    """Return the top posts for each query, ranked by weighted unigram and bigram matches."""
    corpus = materialize(post_clean_text(spark, source))
    return _search_by_keywords(
        read_table(spark, source, SEARCH_QUERIES), corpus, count
    ).selectExpr(*_HIT_COLUMNS)


def post_semantic_search(
    spark: SparkSession,
    source: str,
    *,
    count: int = HITS_PER_QUERY,
    minimum: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the posts nearest to each query embedding, with a cosine similarity of at least ``minimum``."""
    queries = read_table(spark, source, SEARCH_QUERIES)
    vectors = read_vectors(spark, source, keep_repeats=True)
    return _search_by_embedding(queries, vectors, Search(count, minimum)).selectExpr(
        *_HIT_COLUMNS
    )


def post_latent_search(
    spark: SparkSession,
    source: str,
    *,
    count: int = HITS_PER_QUERY,
    minimum: float = SIMILARITY_THRESHOLD,
    buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Search as in :func:`post_semantic_search`, using a latent space fitted on the posts instead of an encoder.

    Tokens are hashed into ``buckets`` features, which fixes the dimensionality without dropping any tokens.
    """
    posts = post_clean_text(spark, source)
    raw_queries = read_table(spark, source, SEARCH_QUERIES)
    corpus = materialize(
        posts.select("post_id", hash_tokens("clean_text", buckets)).toDF("id", "words")
    )
    queries = raw_queries.select(
        "query_id", hash_tokens(clean_text("query_text"), buckets)
    ).toDF("id", "words")
    latent_space = LatentSpace.fit(corpus, "words", terms=buckets)
    query_vectors, post_vectors = (
        latent_space.embed(df, "words").selectExpr("id", "embedding AS vector")
        for df in (queries, corpus)
    )
    return nearest(query_vectors, post_vectors, Search(count, minimum)).selectExpr(
        *_HIT_COLUMNS
    )


def post_neighbours_approx(
    spark: SparkSession,
    source: str,
    *,
    count: int = HITS_PER_QUERY,
    minimum: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find each post's approximate nearest neighbours with LSH, avoiding an all-pairs comparison."""
    vectors = materialize(read_vectors(spark, source))
    neighbours = find_nearest_lsh(
        vectors, vectors, Search(count, minimum, exclude_self=True)
    )
    return neighbours.toDF("post_id", "neighbour_id", "rank", "similarity")


def post_search_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    queries: str | None = None,
    count: int = HITS_PER_QUERY,
) -> DataFrame:
    """Run keyword and semantic search for a table of queries and compare the results.

    ``queries`` is the path to the query table and defaults to ``source``. Writes and returns ``hits``.
    """
    corpus = materialize(clean_posts(load_posts(spark, source)))
    queries_df = read_table(spark, queries or source, SEARCH_QUERIES)
    vectors = read_vectors(spark, source).join(
        corpus.selectExpr("post_id AS id"), "id", "left_semi"
    )
    keyword_hits, semantic_hits = run_concurrently(
        spark,
        lambda: _search_by_keywords(queries_df, corpus, count),
        lambda: _search_by_embedding(queries_df, vectors, Search(count, minimum=0.0)),
    )
    hits = compare_methods({"keyword": keyword_hits, "semantic": semantic_hits})
    hits = broadcast_if_small(
        hits.withColumnsRenamed({"id": "query_id", "match_id": "post_id"})
    )
    columns = (
        "query_id",
        "method",
        "rank",
        "post_id",
        "clean_text",
        "similarity",
        "mean_similarity",
        "in_both",
    )
    return Outputs(spark, output).keep(
        "hits", hits.join(corpus, "post_id").select(*columns)
    )


def _search_by_keywords(queries: DataFrame, corpus: DataFrame, count: int) -> DataFrame:
    texts = corpus.selectExpr("post_id AS id", "clean_text AS text")
    return keyword_search(
        queries.selectExpr("query_id AS id", "query_text AS text"), texts, count
    )


def _search_by_embedding(
    queries: DataFrame, vectors: DataFrame, search: Search
) -> DataFrame:
    query_vectors = queries.selectExpr("query_id AS id", "embedding AS vector").filter(
        is_valid_vector("vector", VECTOR_SIZE)
    )
    return nearest(query_vectors, vectors, search)
