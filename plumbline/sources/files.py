"""Path utilities for Hadoop-compatible file systems, and helpers to read and write CSV with headers."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# RFC 4180: quotes inside a field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Glob for the files Spark writes to a table directory: part files, markers and checksums.
SPARK_FILES = "{part-,_,.}*"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return bool(glob_paths(spark, path))


def require_path(spark: SparkSession, path: str, description: str = "input") -> str:
    """Return ``path`` if it exists, or raise :class:`FileNotFoundError` with ``description`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return path


def require_replaceable(
    spark: SparkSession, path: str, allowed_glob: str = SPARK_FILES
) -> str:
    """Return ``path`` if it is safe to overwrite.

    Raises :class:`FileExistsError` if it is a file or contains entries that do not match ``allowed_glob``.
    """
    fs, hadoop_path = _resolve(spark, path)
    total_count, allowed_count = (
        len(fs.globStatus(hadoop_path.suffix(f"/{pattern}")))
        for pattern in ("*", allowed_glob)
    )
    if total_count > allowed_count or fs.isFile(hadoop_path):
        raise FileExistsError(
            f"{path} holds something other than an earlier output, and is not replaced."
        )
    return path


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories the caller created during this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains nothing but previous Spark output."""
    require_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with headers, treating empty fields as null.

    Columns are strings unless ``infer_types`` enables schema inference, which takes an extra pass.
    ``multiline`` allows line breaks in quoted fields but makes files non-splittable.
    The read fails if headers differ between files.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=multiline, inferSchema=infer_types, enforceSchema=False
    )
    return reader.csv(require_path(spark, path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any previous export.

    All fields are quoted to preserve arbitrary text. Nulls and empty strings are written identically.
    """
    get_overwrite_writer(df, path).options(
        **CSV_DIALECT, quoteAll=True, emptyValue=""
    ).csv(path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
