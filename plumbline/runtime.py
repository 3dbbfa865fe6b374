"""Spark execution helpers: checkpointing, size-checked broadcasts and parallelism."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTES = 32 << 20
MAX_CONCURRENT_ACTIONS = 16
PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``) shared by all executors.

    Only a local session may leave it unset, in which case a path under the warehouse directory is used.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/plumbline"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in a columnar format, which compresses wide numeric tables far better than :func:`materialize`.

    Unlike a file scan, this preserves partitions and row order, so downstream floating-point sums are reproducible.
    """
    return create_column_store(df)()


def create_column_store(df: DataFrame) -> Callable[..., DataFrame]:
    """Checkpoint ``df`` as compressed Arrow batches and return a reader that accepts ``column=value`` filters.

    Spark cannot push predicates down into the serialized batches, so the reader filters in Arrow
    before converting to Spark rows. Used by :func:`materialize_columnar`.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.output_stream(sink, "zstd") as stream, pa.ipc.new_stream(
                stream, batch.schema
            ) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"columns": [sink.getvalue().to_pybytes()]})

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch], filters: dict[str, Any]
    ) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["columns"]):
            for record_batch in pa.ipc.open_stream(
                pa.input_stream(payload.as_buffer(), "zstd")
            ):
                for name, value in filters.items():
                    record_batch = record_batch.filter(
                        pc.equal(record_batch[name], value)
                    )
                yield record_batch

    serialized_df = materialize(df.mapInArrow(serialize_batches, "columns binary"))
    return lambda **filters: serialized_df.mapInArrow(
        lambda batches: deserialize_batches(batches, filters), df.schema
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the outermost ``cached`` context exits. Lost partitions are recomputed."""
    owns_cache = not df.is_cached
    try:
        yield df.persist() if owns_cache else df
    finally:
        if owns_cache:
            df.unpersist()


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it passes :func:`is_small`.

    A larger table is returned without the hint and uses a shuffle join, where adaptive query
    execution (AQE) handles skewed keys.
    """
    lookup_df = materialize(df)
    return F.broadcast(lookup_df) if is_small(lookup_df, row_limit) else lookup_df


def is_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Return whether a materialized DataFrame is within the broadcast row and byte limits.

    The byte size is estimated from string, binary and array columns only.
    """
    size_exprs = [
        F.octet_length(df[name])
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    size_exprs += [
        8 * F.array_size(df[name]).cast("bigint")
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_count, *column_bytes = df.agg(
        F.count("*"), *(F.zeroifnull(F.sum(size)) for size in size_exprs)
    ).first()
    return row_count <= row_limit and sum(column_bytes) <= BROADCAST_BYTES


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses every core and is at least the session's configured count."""
    configured_counts = [
        int(value)
        for name in PARTITION_SETTINGS
        if (value := spark.conf.get(name, None))
    ]
    # A cluster under-reports its cores while executors are starting, so Spark's default remains a lower bound.
    min_partitions = (
        1 if _is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(
        spark.sparkContext.defaultParallelism, min_partitions, *configured_counts
    )


def deal_by(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition by ``keys`` across all task slots before work that is expensive relative to its input size.

    A window or aggregation on the same keys reuses this shuffle. Without an explicit partition
    count, AQE would coalesce partitions by size and leave most cores idle.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys) if keys else df


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A scan with at least one partition per core, as any large scan has, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted statistics, embedded in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
