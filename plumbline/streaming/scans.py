"""Streaming triage of chest X-ray scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plumbline.functions.categories import fill_null_with_unknown
from plumbline.operators.evaluation import with_prediction
from plumbline.operators.images import MAX_PIXEL_VALUE
from plumbline.operators.triage import triage
from plumbline.plans.scans.supplied import (
    CONDITIONS,
    POLICY,
    load_first_network,
    usable_pixels,
)
from plumbline.sources.schemas import XRAY_SCANS
from plumbline.streaming.job import StreamJob
from plumbline.streaming.sinks import AppendTable, UpsertTable, key_bucket

SUMS = {
    "n_scans": "1L",
    "n_overridden": "bigint(overridden)",
    "n_usable": "bigint(confidence IS NOT NULL)",
    "total_confidence": "confidence",
}


class ScanTriageStream(StreamJob):
    """Appends each new scan to its triage tier's worklist and updates the worklist sizes per hospital.

    ``tables`` is the directory containing the pretrained networks; only the first is used. Scans
    are deduplicated by ``scan_id``, no matter how late a duplicate arrives.
    """

    table = XRAY_SCANS

    def __init__(self, spark: SparkSession, folder: str, *, tables: str):
        super().__init__(spark, folder)
        self.network = load_first_network(spark, tables)
        self.triaged = AppendTable(spark, self.path("worklists"))
        self.sizes = UpsertTable(
            spark, self.path("sizes"), ["hospital", "tier"], key_bucket("hospital")
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        probabilities = self.network.probabilities(
            usable_pixels(), MAX_PIXEL_VALUE
        ).alias("probabilities")
        scored_df = stream_df.select(
            "scan_id",
            fill_null_with_unknown("hospital").alias("hospital"),
            probabilities,
        )
        triaged_df = triage(with_prediction(scored_df, CONDITIONS), POLICY).drop(
            "probabilities"
        )
        return {
            "worklists": triaged_df.dropDuplicates(
                ["scan_id"]
            ).writeStream.foreachBatch(self.process)
        }

    def result(self) -> DataFrame:
        mean_confidence_sql = (
            "try_divide(total_confidence, n_usable) AS mean_confidence"
        )
        return self.sizes.read().selectExpr(
            "hospital", "tier", "n_scans", "n_overridden", mean_confidence_sql
        )

    def worklist(self, tier: str) -> DataFrame:
        """Return the scans assigned to the given triage tier."""
        return self.triaged.read().filter(F.col("tier") == tier)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of new scans and add them to the worklist totals from before this batch."""
        new_df = self.triaged.append(batch_df.sortWithinPartitions("tier"), batch_id)
        stats_df = new_df.selectExpr(
            *self.sizes.keys, *(f"{sql} AS {name}" for name, sql in SUMS.items())
        )
        if (
            previous_df := self.sizes.before(batch_id, new_df.select(*self.sizes.keys))
        ) is not None:
            stats_df = stats_df.unionByName(previous_df)
        self.sizes.upsert(
            stats_df.groupBy(*self.sizes.keys).agg(
                *(F.sum(name).alias(name) for name in SUMS)
            ),
            batch_id,
        )
