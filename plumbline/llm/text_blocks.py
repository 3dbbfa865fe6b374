"""Pack texts into blocks and run a distributed sort on keys derived from each block's bytes.

With one key per byte, the overhead of a Spark row per key would far exceed the cost of sorting. Instead,
each block emits its *distinct* keys once, as one packed run per key range. Spark shuffles the runs by key
range, each range is sorted and reduced to one result per key, and the results are returned to each block
in the order it emitted the keys. Even a hot key covering a third of the corpus is sent only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.arrays import (
    binary_column,
    byte_view,
    dense_ranks,
    iter_row_slices,
    sort_and_group,
    whole,
)
from plumbline.llm.scratch import ScratchDirectory
from plumbline.runtime import create_local_df, get_parallelism

# Blocks and key ranges are sized so that sorting fits in the CPU cache.
BLOCK_BYTES = 1 << 20
KEYS_PER_RANGE = 1 << 19
MAX_DOC_ID = np.iinfo(np.int64).max
# A two-part sort key and its associated value.
ENTRY_DTYPE = np.dtype([("first", "<u8"), ("second", "<u8"), ("value", "<i8")])
RUNS_SCHEMA = "block long, key_range long, first binary, second binary, value binary"
RESULTS_SCHEMA = "block long, key_range long, answers binary, n_nonzero long"
# Sample sizes for choosing range bounds. They affect how balanced the ranges are, never the results.
SAMPLES_PER_BLOCK = 64
MAX_SAMPLES = 1 << 21
MAX_SAMPLE_BLOCKS = 1024


class Block:
    """Rows of ``(doc_id, text_hash, start, bytes)``, with each distinct byte string stored once in ``data``."""

    def __init__(self, content: pa.Buffer):
        self.rows = pa.ipc.open_stream(
            content, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        self.data, self.offsets = byte_view(self.rows["bytes"].dictionary)
        self.sizes = np.diff(self.offsets)
        self.string_of_row = self.rows["bytes"].indices.to_numpy()
        self.doc_of_row = self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()

    def words(self) -> np.ndarray:
        """Read the eight bytes starting at each position as a big-endian integer, preserving lexicographic order."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), ">u8", padded, strides=(1,)).astype(np.uint64)

    def has_room(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``length`` bytes fits within one string."""
        window_counts = np.maximum(self.sizes - length + 1, 0)
        pattern = np.tile([True, False], len(self.sizes))
        return np.repeat(
            pattern,
            np.column_stack([window_counts, self.sizes - window_counts]).ravel(),
        )

    def owners(self, agg_fn: np.ufunc) -> np.ndarray:
        """Return, for each position, the minimum or maximum ``doc_id`` of the rows that share its string."""
        doc_ids = np.empty(len(self.sizes), np.int64)
        doc_ids[self.string_of_row] = self.doc_of_row
        agg_fn.at(doc_ids, self.string_of_row, self.doc_of_row)
        return np.repeat(doc_ids, self.sizes)


# Callbacks that take a block and its results from all previous sorts.
BlockEntriesFn = Callable[[Block, list[np.ndarray]], np.ndarray]
BlockTableFn = Callable[[Block, list[np.ndarray]], pa.Table]
# Takes a key range id, its values sorted by key and the offsets of each key group; returns one result per key.
RangeReducer = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def entries(
    first: np.ndarray, second: np.ndarray | int, value: np.ndarray
) -> np.ndarray:
    """Pack a block's sort entries. The keys ``(first, second)`` must be distinct and in ascending order."""
    packed = np.empty(len(first), ENTRY_DTYPE)
    packed["first"], packed["second"], packed["value"] = first, second, value
    return packed


@dataclass(frozen=True)
class TextBlocks:
    """A persisted table of blocks, with the persisted results of each completed sort."""

    scratch: ScratchDirectory
    table: DataFrame
    count: int
    sample: list[int]
    answers: tuple[DataFrame, ...] = ()

    @classmethod
    def pack(
        cls, rows: DataFrame, scratch: ScratchDirectory, block_bytes: int = BLOCK_BYTES
    ) -> TextBlocks:
        """Pack consecutive rows of ``(doc_id, text_hash, start, bytes)`` into blocks."""
        contents = rows.select("doc_id", "text_hash", "start", "bytes").mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes), "content binary"
        )
        table = scratch.store(
            contents.withColumn("block", F.monotonically_increasing_id())
        )
        count = table.count()
        sample = (
            table.select("block")
            .orderBy(F.xxhash64("block"))
            .take(min(4 + count // 64, MAX_SAMPLE_BLOCKS))
        )
        return cls(scratch, table, count, [row.block for row in sample])

    def apply(self, block_fn: BlockTableFn, schema: str) -> DataFrame:
        """Apply ``block_fn`` to every block and return the combined rows."""
        return self._per_block(
            lambda _, block, results: block_fn(block, results), schema
        )

    def sort(self, entries_fn: BlockEntriesFn, reducer: RangeReducer) -> TextBlocks:
        """Sort and reduce the entries of all blocks by key, and persist the results for each block's entries."""
        bounds = self._range_bounds(entries_fn)
        runs = self._per_block(
            lambda block_id, *state: _runs(block_id, entries_fn(*state), bounds),
            RUNS_SCHEMA,
        )
        results = runs.groupBy("key_range").applyInArrow(
            lambda group: _reduce_key_range(group, reducer), RESULTS_SCHEMA
        )
        return replace(self, answers=(*self.answers, self.scratch.store(results)))

    def all_answers_zero(self) -> bool:
        """Return whether the last sort produced zero for every key."""
        return self.answers[-1].filter("n_nonzero > 0").isEmpty()

    def _per_block(
        self, block_fn: Callable[[int, Block, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        n_sorts = len(self.answers)
        results = create_local_df(
            self.table.sparkSession, [], f"{RESULTS_SCHEMA}, sort_no int"
        )
        for sort_no, table in enumerate(self.answers):
            results = results.unionByName(table.withColumn("sort_no", F.lit(sort_no)))

        def process_block(block_table, block_results):
            block_results = block_results.sort_by("key_range")
            results_by_sort = [
                block_results["answers"].filter(pc.equal(block_results["sort_no"], i))
                for i in range(n_sorts)
            ]
            block = Block(block_table["content"][0].as_buffer())
            return block_fn(
                block_table["block"][0].as_py(),
                block,
                [byte_view(runs)[0].view(np.int64) for runs in results_by_sort],
            )

        return (
            self.table.groupBy("block")
            .cogroup(results.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _range_bounds(self, entries_fn: BlockEntriesFn) -> np.ndarray:
        """Compute range partition bounds from a sample of blocks, which is also used to estimate the key count."""
        if self.count <= 1:
            return np.empty(0, ENTRY_DTYPE)
        sample_size = min(SAMPLES_PER_BLOCK * self.count, MAX_SAMPLES) // len(
            self.sample
        )

        def sample_entries(block, results):
            block_entries = entries_fn(block, results)
            return pa.table(
                {
                    "n_keys": [len(block_entries)],
                    "entries": [
                        block_entries[
                            :: len(block_entries) // sample_size + 1
                        ].tobytes()
                    ],
                }
            )

        in_sample = F.col("block").isin(self.sample)
        sampled_blocks = replace(
            self,
            table=self.table.filter(in_sample),
            answers=tuple(df.filter(in_sample) for df in self.answers),
        )
        samples = sampled_blocks.apply(
            sample_entries, "n_keys long, entries binary"
        ).toArrow()
        n_keys = int(samples["n_keys"].to_numpy().mean() * self.count)
        n_ranges = max(
            n_keys // KEYS_PER_RANGE,
            min(get_parallelism(self.table.sparkSession), self.count),
        )
        keys = np.sort(byte_view(samples["entries"])[0].view(ENTRY_DTYPE))
        bounds = keys[:: len(keys) // n_ranges + 1][1:]
        return entries(
            bounds["first"], bounds["second"], np.full(len(bounds), -MAX_DOC_ID - 1)
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        rows = pa.Table.from_batches([*remainder, batch])
        chunks = [
            rows[row_slice]
            for row_slice in iter_row_slices(rows["bytes"], block_bytes, block_bytes)
        ]
        yield from map(_serialise_block, chunks[:-1])
        remainder = chunks[-1].to_batches() if chunks else []
    if remainder:
        yield _serialise_block(pa.Table.from_batches(remainder))


def _serialise_block(rows: pa.Table) -> pa.RecordBatch:
    columns = {name: whole(rows[name]) for name in rows.column_names}
    batch = pa.record_batch(columns | {"bytes": columns["bytes"].dictionary_encode()})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def _runs(block_id: int, block_entries: np.ndarray, bounds: np.ndarray) -> pa.Table:
    offsets = np.concatenate(
        [[0], np.searchsorted(block_entries, bounds), [len(block_entries)]]
    )
    nonempty_ranges = np.flatnonzero(np.diff(offsets))
    fields = {
        name: binary_column(
            block_entries[name], np.append(offsets[nonempty_ranges], len(block_entries))
        )
        for name in ENTRY_DTYPE.names
    }
    return pa.table(
        {
            "block": np.full(len(nonempty_ranges), block_id),
            "key_range": nonempty_ranges,
            **fields,
        }
    )


def _reduce_key_range(runs: pa.Table, reducer: RangeReducer) -> pa.Table:
    first, second, value = (
        byte_view(runs[name])[0].view(ENTRY_DTYPE[name]) for name in ENTRY_DTYPE.names
    )
    distinct_second, second_ranks = dense_ranks(second)
    order, group_offsets = sort_and_group(
        dense_ranks(first)[1].astype(np.int64) * len(distinct_second) + second_ranks
    )
    results = np.empty(len(order), np.int64)
    results[order] = np.repeat(
        reducer(runs["key_range"][0].as_py(), value[order], group_offsets),
        np.diff(group_offsets),
    )
    run_offsets = byte_view(runs["value"])[1] // results.itemsize
    return pa.table(
        {
            "block": runs["block"],
            "key_range": runs["key_range"],
            "answers": binary_column(results, run_offsets),
            "n_nonzero": np.add.reduceat(
                results != 0, run_offsets[:-1], dtype=np.int64
            ),
        }
    )
