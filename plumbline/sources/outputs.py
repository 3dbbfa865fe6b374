"""Job outputs: one subdirectory per table, overwritten on each run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.runtime import make_unique_path, run_concurrently
from plumbline.sources.files import get_overwrite_writer, require_path, write_csv

log = logging.getLogger(__name__)

Report = DataFrame | Callable[[], DataFrame]


class Outputs:
    """Read and write named tables under ``folder``, which defaults to a unique path in the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or make_unique_path(spark, "outputs")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the output path of the named table."""
        return f"{self.folder}/{name}"

    def keep(self, name: str, report: Report) -> DataFrame:
        """Write a table as Parquet and read it back for downstream steps."""
        df = report if isinstance(report, DataFrame) else report()
        get_overwrite_writer(df, self.path(name)).parquet(self.path(name))
        log.info("Wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write(self, **reports: Report) -> dict[str, DataFrame]:
        """Write tables concurrently with :meth:`keep` and return them keyed by name.

        Pass a callable instead of a DataFrame when building the DataFrame itself triggers Spark jobs.
        """
        written_tables = run_concurrently(
            self.spark,
            *(partial(self.keep, name, report) for name, report in reports.items()),
        )
        return dict(zip(reports, written_tables))

    def write_csv(self, **tables: DataFrame) -> None:
        """Write tables concurrently as CSV with headers."""
        run_concurrently(
            self.spark,
            *(partial(write_csv, df, self.path(name)) for name, df in tables.items()),
        )

    def read(self, name: str) -> DataFrame:
        """Read a previously written Parquet table, raising :class:`FileNotFoundError` if it is missing."""
        return self.spark.read.parquet(
            require_path(self.spark, self.path(name), f"saved {name}")
        )
