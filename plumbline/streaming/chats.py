"""Streaming churn features computed from support chat logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plumbline.operators.sequences import with_parsed_timestamp
from plumbline.plans.chats.contacts import (
    aggregate_by_channel,
    build_features_from_aggregates,
    is_usable_contact,
)
from plumbline.runtime import cached
from plumbline.sources.schemas import CHAT_LOGS
from plumbline.streaming.job import StreamJob
from plumbline.streaming.sinks import UpsertTable, key_bucket


class ChatFeatureStream(StreamJob):
    """Incrementally updates each customer's churn features as support contacts arrive.

    Contacts with no customer ID or no parseable timestamp are written to the rejected table.
    """

    table = CHAT_LOGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tallies = UpsertTable(
            spark,
            self.path("tallies"),
            ["customer_id", "channel"],
            key_bucket("customer_id"),
        )
        self.features = UpsertTable(
            spark, self.path("features"), ["customer_id"], key_bucket("customer_id")
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = with_parsed_timestamp(stream_df, "ts_text")
        aggregates_df = aggregate_by_channel(parsed_df.filter(is_usable_contact()))
        return {
            "features": aggregates_df.writeStream.outputMode("update").foreachBatch(
                self.process
            ),
            "rejected": self.set_aside(
                parsed_df.filter(~is_usable_contact()).select(*stream_df.columns)
            ),
        }

    def result(self) -> DataFrame:
        return self.features.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of updated aggregates and recompute features for the affected customers."""
        with cached(batch_df.repartition("customer_id")) as updates_df:
            self.tallies.upsert(updates_df, batch_id)
            current_df = self.tallies.before(
                batch_id + 1, updates_df.select("customer_id")
            )
            self.features.upsert(
                build_features_from_aggregates(
                    updates_df if current_df is None else current_df
                ),
                batch_id,
            )

    def rejection_counts(self) -> DataFrame:
        """Count rejected contacts by ``reason``."""
        reason = F.expr(
            "IF(customer_id IS NULL, 'no_customer', 'unreadable_time') AS reason"
        )
        return self.rejected().groupBy(reason).agg(F.count("*").alias("n"))
