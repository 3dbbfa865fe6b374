"""Out-of-time evaluation of post moderation, by language and platform."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.categories import is_valid_label, fill_null_with_unknown
from plumbline.functions.numbers import divide_or_zero
from plumbline.models.text_classifier import TextClassifier
from plumbline.operators.groups import union_tables
from plumbline.operators.moderation import (
    SIMILARITY_THRESHOLD,
    harmful_matcher,
    moderate,
)
from plumbline.operators.splits import ordered_split
from plumbline.plans.posts.corpus import clean_posts, read_posts, read_vectors
from plumbline.plans.posts.moderation import harmful_vectors
from plumbline.runtime import materialize, run_concurrently
from plumbline.sources.outputs import Outputs

DIMENSIONS = ("lang", "platform")
# Lower than usual to favour recall: a missed harmful post costs more than an unnecessary review.
SCORE_THRESHOLD = 0.3


def post_segment_monitoring_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    text_column: str = "text",
    label_columns: Sequence[str] = ("hate_speech", "spam"),
    score_threshold: float = SCORE_THRESHOLD,
    similarity_threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """For each label, train both moderation stages on the first 80% of posts and evaluate them on the rest.

    Writes ``decisions`` (each test post's probability and stage) and ``segments``. Returns ``segments``.
    """
    outputs = Outputs(spark, output)
    vectors = read_vectors(spark, source)
    posts_by_label = {
        label: read_posts(spark, source, text_column, label) for label in label_columns
    }
    tasks = (
        partial(_moderate_posts, posts, vectors, score_threshold, similarity_threshold)
        for posts in posts_by_label.values()
    )
    decisions_by_label = dict(zip(posts_by_label, run_concurrently(spark, *tasks)))
    decisions = outputs.keep(
        "decisions", union_tables("label_column", decisions_by_label)
    )
    return outputs.keep("segments", _aggregate_by_segment(decisions))


def _moderate_posts(
    posts: DataFrame,
    vectors: DataFrame,
    score_threshold: float,
    similarity_threshold: float,
) -> DataFrame:
    labelled = ordered_split(
        materialize(clean_posts(posts, DIMENSIONS).filter(is_valid_label("label"))),
        "post_id",
        "label",
    )
    train = labelled.filter("split = 'train'")
    scored = TextClassifier.fit(train, "clean_text").score(
        labelled.filter("split = 'test'"), "clean_text"
    )
    matcher = harmful_matcher(harmful_vectors(train, vectors), similarity_threshold)
    decisions = moderate(
        materialize(scored.drop("clean_text", "split")),
        "post_id",
        vectors,
        matcher,
        score_threshold,
    )
    return decisions.withColumnRenamed("score", "probability")


def _aggregate_by_segment(decisions: DataFrame) -> DataFrame:
    true_positives = F.expr("count_if(label = 1 AND stage != 'cleared')")
    return (
        decisions.unpivot(
            ["label_column", "label", "probability", "stage"],
            DIMENSIONS,
            "dimension",
            "segment",
        )
        .groupBy(
            "label_column",
            "dimension",
            fill_null_with_unknown("segment").alias("segment"),
        )
        .agg(
            F.count("*").alias("n_posts"),
            F.sum("label").alias("n_harmful"),
            F.avg("probability").alias("mean_probability"),
            F.expr("count_if(stage = 'classifier') AS n_classifier"),
            F.expr("count_if(stage = 'similarity') AS n_similarity"),
            divide_or_zero(
                true_positives, F.expr("count_if(stage != 'cleared')")
            ).alias("precision"),
            divide_or_zero(true_positives, F.sum("label")).alias("recall"),
        )
    )
