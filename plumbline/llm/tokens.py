"""Tokenise documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from plumbline.llm.arrays import (
    binary_column,
    list_column,
    sizes_to_offsets,
    ranges,
    iter_row_slices,
)
from plumbline.llm.tasks import broadcast_with_class

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
WORDS_PER_CALL = 500
# Maximum number of words whose token ids a worker caches across batches (about 30 MB).
WORD_CACHE_SIZE = 800_000
BYTES_PER_LOOKUP = 10 << 20


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    end_id: int = END_OF_DOCUMENT_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into chunks of ``max_length``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed as little-endian
    uint32). Null or empty text produces only ``end_id``. Every input row is tokenised, including rows with
    null or duplicate ids. Other columns are ignored.

    ``by_word`` encodes each distinct word once, which is several times faster. It produces the same
    ids only if the tokenizer drops whitespace and never merges tokens across it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast_with_class(
        (_CachedWordEncoder if by_word else _Encoder)(tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids, offsets in encoder.value.encode(batch["text"]):
                terminated_ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
                yield _split_into_chunks(
                    doc_ids, terminated_ids, np.diff(offsets) + 1, max_length
                )
                doc_ids = doc_ids[len(offsets) - 1 :]
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, CHUNKS_SCHEMA)


class _Encoder:
    """A tokenizer that is lazily built from its JSON definition, once per worker."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._built: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and row offsets for each slice of ``texts``."""
        for row_slice in iter_row_slices(texts):
            ids = [
                np.array(self._tokens(text).ids, np.uint32)
                for text in texts[row_slice].to_pylist()
            ]
            yield np.concatenate(ids), sizes_to_offsets(np.fromiter(map(len, ids), int))

    def _tokens(self, text: str) -> Encoding:
        self._built = self._built or Tokenizer.from_str(self._definition)
        return self._built.encode(text, add_special_tokens=False)


class _CachedWordEncoder(_Encoder):
    """An encoder that caches token ids per word and tokenises only cache misses."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for lookup_slice in iter_row_slices(texts, BYTES_PER_LOOKUP):
            word_lists = pc.ascii_split_whitespace(texts[lookup_slice])
            words = word_lists.flatten().dictionary_encode()
            word_offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
            ids_by_word = self._ids_of(words.dictionary.cast(pa.string()))
            for row_slice in iter_row_slices(texts[lookup_slice]):
                bounds = word_offsets[row_slice.start : row_slice.stop + 1]
                token_ids = ids_by_word.take(words.indices[bounds[0] : bounds[-1]])
                yield token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
                    bounds - bounds[0]
                ].astype(np.int64)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + WORDS_PER_CALL].to_pylist()
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        words = pa.concat_arrays([self._words, new_words])
        ids = pa.concat_arrays([self._ids, *map(self._spell, batches)])
        self._words, self._ids = words[:WORD_CACHE_SIZE], ids[:WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _spell(self, words: list[str]) -> pa.Array:
        tokens = self._tokens(" ".join(words))
        word_starts = sizes_to_offsets(np.fromiter(map(len, words), int) + 1)
        token_starts = np.fromiter(map(itemgetter(0), tokens.offsets), int)
        return list_column(
            np.array(tokens.ids, np.uint32), np.searchsorted(token_starts, word_starts)
        )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // max_length)
    row_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
    chunk_indices = ranges(np.zeros_like(n_chunks), n_chunks)
    lengths = np.minimum(
        doc_lengths[row_indices] - chunk_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": lengths,
            "ids": binary_column(ids, sizes_to_offsets(lengths)),
        }
    )
