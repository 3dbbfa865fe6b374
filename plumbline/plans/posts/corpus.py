"""Social posts: loading, profiling and text feature extraction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.arrays import is_valid_vector, tile, total
from plumbline.functions.categories import is_valid_label
from plumbline.functions.columns import with_pushdown_barrier
from plumbline.functions.text import GRID_SYMBOLS, clean_text, count_symbols
from plumbline.models.latent_space import LatentSpace
from plumbline.models.sentence_encoder import encode_texts
from plumbline.models.text_classifier import fit_vocabulary
from plumbline.operators.distributions import compute_boxplot_stats
from plumbline.operators.profiling import (
    compute_class_balance,
    profile_missing_values,
    get_top_categories,
)
from plumbline.runtime import repartition_small_scan
from plumbline.sources.files import write_csv
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import ENCODER_TOKENS, POST_VECTORS, SOCIAL_POSTS
from plumbline.sources.tables import read_table, require_non_empty

LABEL_COLUMNS = ("hate_speech", "spam", "label")
VECTOR_SIZE = 64
GRID_CELLS = 28 * 28


def load_posts(spark: SparkSession, source: str) -> DataFrame:
    """Load posts from Parquet or CSV, raising on a missing path, empty input, or missing text or label column."""
    return require_non_empty(read_table(spark, source, SOCIAL_POSTS), "the posts")


def post_csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the posts with a header row to ``posts.csv`` in the output directory and read them back.

    All values are preserved, except that empty strings are read back as null.
    """
    csv_path = Outputs(spark, output).path("posts.csv")
    write_csv(load_posts(spark, source), csv_path)
    return load_posts(spark, csv_path)


def post_missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Report the data type and missing value count of each column in the posts table."""
    return profile_missing_values(read_table(spark, source, SOCIAL_POSTS))


def post_class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute class counts, proportions, imbalance and balanced class weights for each label column."""
    return compute_class_balance(read_table(spark, source, SOCIAL_POSTS), LABEL_COLUMNS)


def post_top_categories(
    spark: SparkSession, source: str, *, count: int = 10
) -> DataFrame:
    """Return the most frequent platforms and languages."""
    return get_top_categories(
        read_table(spark, source, SOCIAL_POSTS), ["platform", "lang"], count
    )


def post_engagement_box(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of engagement for harmless and harmful posts."""
    return compute_boxplot_stats(
        read_table(spark, source, SOCIAL_POSTS).filter("label IS NOT NULL"),
        ["label"],
        "engagement",
    )


def post_clean_text(spark: SparkSession, source: str) -> DataFrame:
    """Lowercase post text, strip URLs and punctuation, and drop posts that are empty after cleaning."""
    return clean_posts(read_table(spark, source, SOCIAL_POSTS))


def post_tfidf_weights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for all posts, using a vocabulary fitted on the labelled posts.

    Also writes ``vocabulary``.
    """
    posts = post_clean_text(spark, source)
    vocabulary = fit_vocabulary(posts.filter(is_valid_label("label")), "clean_text")
    Outputs(spark, output).write(vocabulary=vocabulary.to_frame(spark))
    return vocabulary.term_rows(posts, "clean_text").select(
        "post_id", "term", "n", "weight"
    )


def post_char_grid(spark: SparkSession, source: str) -> DataFrame:
    """Encode each post as a 28x28 grid of character frequencies, for use as input to an image model."""
    return with_char_grid(post_clean_text(spark, source)).select(
        "post_id", "n_symbols", "grid"
    )


def post_svd_embeddings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute dense post embeddings with an SVD fitted on the corpus, for use when no text encoder is available.

    Also writes ``latent_space``, which can embed new texts in the same space.
    """
    posts = post_clean_text(spark, source)
    latent_space = LatentSpace.fit(posts, "clean_text")
    Outputs(spark, output).write(latent_space=latent_space.to_frame(spark))
    return latent_space.embed(posts, "clean_text").select(
        "post_id", "n_terms", "embedding"
    )


def post_sentence_encode(
    spark: SparkSession, source: str, *, encoder: str | None = None
) -> DataFrame:
    """Embed each post's cleaned text by mean-pooling the subword token vectors of a supplied encoder.

    ``encoder`` is the path to the token table and defaults to ``source``.
    """
    texts = post_clean_text(spark, source).selectExpr(
        "post_id AS id", "clean_text AS text"
    )
    return encode_texts(
        texts, read_table(spark, encoder or source, ENCODER_TOKENS)
    ).withColumnRenamed("id", "post_id")


def read_posts(
    spark: SparkSession, source: str, text_column: str, label_column: str
) -> DataFrame:
    """Read posts with the given columns copied to ``text`` and ``label``, raising if either is missing."""
    required_columns = {text_column: "string", label_column: "int"}
    base_defaults = {**SOCIAL_POSTS.defaults, "text": "NULL", "label": "NULL"}
    defaults = {
        name: sql for name, sql in base_defaults.items() if name not in required_columns
    }
    table = replace(
        SOCIAL_POSTS,
        columns={**SOCIAL_POSTS.columns, **required_columns},
        defaults=defaults,
    )
    posts = read_table(spark, source, table)
    return posts.withColumns({"text": posts[text_column], "label": posts[label_column]})


def clean_posts(posts: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Clean freshly read posts as in :func:`post_clean_text`, passing ``extra_columns`` through."""
    clean_text_col = with_pushdown_barrier(clean_text("text")).alias("clean_text")
    return (
        repartition_small_scan(posts, "post_id")
        .select("post_id", clean_text_col, "label", *extra_columns)
        .filter("clean_text != ''")
    )


def with_char_grid(posts: DataFrame) -> DataFrame:
    """Add ``n_symbols`` and ``grid``, the frequencies of a-z and space tiled to fill an image."""
    frequencies = F.expr("transform(_counts, n -> float(n / greatest(n_symbols, 1)))")
    return (
        posts.withColumn("_counts", count_symbols("clean_text"))
        .withColumn("n_symbols", total("_counts").cast("bigint"))
        .withColumn("grid", tile(frequencies, len(GRID_SYMBOLS), GRID_CELLS))
        .drop("_counts")
    )


def read_vectors(
    spark: SparkSession, source: str, *, keep_repeats: bool = False
) -> DataFrame:
    """Read valid post vectors as ``(id, vector)``. Set ``keep_repeats`` to skip deduplication by ID and its shuffle."""
    valid_vectors = (
        read_table(spark, source, POST_VECTORS)
        .toDF("id", "vector")
        .filter(is_valid_vector("vector", VECTOR_SIZE))
    )
    return valid_vectors if keep_repeats else valid_vectors.dropDuplicates(["id"])
