"""Near-duplicate detection with SimHash (Charikar, 2002): find documents whose fingerprints differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plumbline.llm.components import connected_components
from plumbline.llm.pigeonhole import BITS, bit_matrix, find_hamming_pairs
from plumbline.llm.tables import row_key, semi_join_by_row_key, anti_join_by_row_key
from plumbline.operators.groups import SkewJoinLookup
from plumbline.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SHINGLES_PER_STEP = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long, setting each bit that is set in over half of the XXH64 shingle hashes.

    ASCII letters are lower-cased, words are split on ASCII whitespace, and repeated shingles count each time. A
    text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [
                _compute_simhash_bits(text.as_py() or b"", shingle_words)
                for text in texts
            ]
        )
        return pa.array(
            np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return compute_fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row ``key``, ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in the
    connected component, or null if all its ids are null. Exact duplicates share a fingerprint and are searched once.
    Null and empty texts have fingerprint zero and are matched like any other. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "key", "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each of the :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by the text hash, and then by the
    sort order of the row's JSON representation.
    """
    grouped = materialize(_assign_duplicate_groups(docs, shingle_words, max_distance))
    tied_keys = materialize(
        grouped.filter("key = keeper")
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    unique_docs = anti_join_by_row_key(
        docs, grouped.filter("key != keeper").select("key").union(tied_keys)
    )
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = semi_join_by_row_key(docs, tied_keys)
    first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*")))
    return unique_docs.union(
        tied_docs.groupBy(row_key(tied_docs))
        .agg(first_row.alias("row"))
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's canonical row as ``keeper``."""
    fingerprint_col = fingerprint(docs["text"], shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        docs.select(row_key(docs).alias("key"), fingerprint_col)
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnumbered"), "key")
    agg_exprs = F.min(sort_key).alias("first"), F.count("*").alias("copies")
    distinct = materialize(fingerprinted.groupBy("fingerprint").agg(*agg_exprs))
    components = connected_components(find_hamming_pairs(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    connected = materialize(distinct.join(components, "fingerprint"))
    root_lookup = SkewJoinLookup(
        connected.groupBy("root").agg(F.min("first").alias("first_linked"))
    )
    assignments = distinct.join(
        root_lookup.join(connected.select("fingerprint", "root"), ["root"]),
        "fingerprint",
        "left",
    )
    canonical_key = F.coalesce("first_linked", "first")["key"].alias("keeper")
    key_lookup = SkewJoinLookup(
        assignments.filter("copies > 1 OR root IS NOT NULL").select(
            "fingerprint", canonical_key
        )
    )
    return key_lookup.join(fingerprinted, ["fingerprint"], "left").withColumn(
        "keeper", F.coalesce("keeper", "key")
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bit_counts += bit_matrix(hashes[start : start + SHINGLES_PER_STEP]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)
