"""Streaming aggregation of sales transactions into daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plumbline.operators.series import aggregate_daily_totals
from plumbline.plans.sales.series import DATE, STORE
from plumbline.sources.schemas import DAILY_SALES
from plumbline.streaming.job import StreamJob
from plumbline.streaming.sinks import UpsertTable


class DailySalesStream(StreamJob):
    """Incrementally updates each store's daily totals as transactions and late corrections arrive.

    Transactions with a null date are written to the rejected table.
    """

    table = DAILY_SALES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = UpsertTable(
            spark,
            self.path("totals"),
            [*STORE, DATE],
            f"4 * year({DATE}) + quarter({DATE})",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        totals_df = aggregate_daily_totals(
            stream_df, STORE, DATE, "amount"
        ).withColumnRenamed("amount", "sales")
        return {
            "totals": totals_df.writeStream.outputMode("update").foreachBatch(
                self.totals.upsert
            ),
            "rejected": self.set_aside(stream_df.filter(f"{DATE} IS NULL")),
        }

    def result(self) -> DataFrame:
        return self.totals.read()
