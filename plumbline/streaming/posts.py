"""Streaming content moderation for social posts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plumbline.functions.categories import is_valid_label
from plumbline.functions.text import clean_text
from plumbline.models.text_classifier import TextClassifier
from plumbline.operators.moderation import Matcher, harmful_matcher, moderate
from plumbline.plans.posts.corpus import post_clean_text, read_vectors
from plumbline.plans.posts.moderation import harmful_vectors
from plumbline.runtime import cached
from plumbline.sources.files import exists
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import SOCIAL_POSTS
from plumbline.sources.tables import read_table
from plumbline.streaming.job import StreamJob
from plumbline.streaming.sinks import AppendTable


class PostModerationStream(StreamJob):
    """Runs two-stage moderation on unlabelled posts and queues flagged posts for review.

    ``tables`` is the directory containing the labelled posts and post embeddings. The classifier
    and known harmful embeddings are saved on the first run and reloaded on every restart.
    A post's embedding must already be in the vector table when the post arrives.
    """

    table = SOCIAL_POSTS

    def __init__(self, spark: SparkSession, folder: str, *, tables: str):
        super().__init__(spark, folder)
        self.tables = tables
        self.model = Outputs(spark, self.path("model"))
        self.decisions = AppendTable(spark, self.path("decisions"))
        self.review_queue = AppendTable(spark, self.path("review_queue"))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        self._fit_once()
        posts_df = stream_df.filter("label IS NULL").select(
            "post_id", "text", clean_text("text").alias("clean_text")
        )
        scored_df = (
            TextClassifier.load(self.model)
            .score(posts_df, "clean_text")
            .drop("clean_text")
        )
        return {"decisions": scored_df.writeStream.foreachBatch(self.process)}

    def result(self) -> DataFrame:
        return self.decisions.read().drop("batch_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run second-stage moderation on a micro-batch of scored posts, write the decisions and queue flagged posts."""
        with cached(batch_df) as scored_df:
            # Post IDs increase over time, so filtering on the batch's ID range skips most of the vector table.
            min_id, max_id = scored_df.agg(F.min("post_id"), F.max("post_id")).first()
            vectors_df = read_vectors(self.spark, self.tables).filter(
                F.col("id").between(min_id, max_id)
            )
            moderated_df = moderate(
                scored_df.drop("text"), "post_id", vectors_df, self._match
            )
            decisions_df = self.decisions.append(
                moderated_df.withColumnRenamed("score", "probability"), batch_id
            )
            flagged_df = decisions_df.filter("stage != 'cleared'").join(
                scored_df.select("post_id", "text"), "post_id"
            )
            self.review_queue.append(flagged_df, batch_id)

    @cached_property
    def _match(self) -> Matcher:
        return harmful_matcher(self.model.read("known_harmful"))

    def _fit_once(self) -> None:
        # The known harmful embeddings are written last, so their _SUCCESS marker means the model is complete.
        if not exists(self.spark, self.model.path("known_harmful/_SUCCESS")):
            labelled_df = post_clean_text(self.spark, self.tables).filter(
                is_valid_label("label")
            )
            TextClassifier.fit(labelled_df, "clean_text").save(self.model)
            posts_df = read_table(self.spark, self.tables, SOCIAL_POSTS)
            self.model.keep(
                "known_harmful",
                harmful_vectors(posts_df, read_vectors(self.spark, self.tables)),
            )
