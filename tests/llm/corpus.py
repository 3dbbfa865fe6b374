"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.runtime import create_local_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "xa": ("ka", "lo", "mi", "nu", "ta", "ri", "so", "an"),
    "xb": ("sch", "ün", "ge", "ber", "ei", "ach", "ß", "un"),
    "xc": ("да", "но", "ри", "ку", "ще", "ов", "ли", "я"),
}
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key bytes spans start end kept score lang_pred fingerprint component_id ids words rules length offset piece "
    "sequence_id row seed item item_id coverage toxic count position first keeper kind token part speaker a b"
).split()
# Null and empty text, null and duplicate IDs, a duplicate row, and unusual whitespace and characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "12 + 34"),
    (9005, "one"),
    (9005, "two words"),
    (9006, "İ É é 😀 \x00 \x1c   end"),
    (9006, "İ É é 😀 \x00 \x1c   end"),
    (None, "a text without an id"),
    (None, None),
]


def generate_text(rng: Random, n_words: int, language: str = "xa") -> str:
    """Generate random sentences with ``n_words`` words in total."""
    sentences = []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(6, 14))
        words = (
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        n_words -= sentence_length
    return " ".join(sentences)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns to check that operators handle column name collisions."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of ``(doc_id, text)`` plus ``extra_schema`` and the conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))
