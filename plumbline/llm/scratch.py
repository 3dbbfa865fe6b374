"""Temporary storage for large intermediate tables, deleted as soon as a job is done with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.runtime import make_unique_path
from plumbline.sources.files import remove_temp_dir

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes wide, so the size of a row group is checked early and kept small.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ScratchDirectory:
    """Context manager for a temporary directory on shared storage, deleted with all its tables on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_unique_path(spark, "scratch")
        self._tables = 0

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        remove_temp_dir(self._spark, self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet with shuffle file cleanup enabled, and return a DataFrame that reads it back."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        conf = self._spark.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
        conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            df.write.options(**WIDE_ROW_WRITE_OPTIONS).parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)
