"""Column expressions for text cleaning, tokenisation and character statistics."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, as_column, constant_array

OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
URL_PATTERN = r"(?U)(?:http|www)\S+"
# A token is a sequence of two or more letters, digits or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Symbols counted in the character frequency grid, in grid order.
GRID_SYMBOLS = string.ascii_lowercase + " "


def trim_whitespace(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace. The built-in ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")


def lower_case(text: ColumnLike) -> Column:
    """Lowercase Unicode text. Capital I variants are mapped first because Turkish locales treat them differently."""
    dotted_i_replaced = F.replace(text, F.lit("İ"), F.lit("i̇"))
    return F.lower(F.replace(dotted_i_replaced, F.lit("I"), F.lit("i")))


def clean_text(text: ColumnLike) -> Column:
    """Lowercase text, remove URLs and keep words of a-z and 0-9 separated by single spaces. Returns '' for null."""
    without_urls = F.regexp_replace(lower_case(text), URL_PATTERN, " ")
    return F.coalesce(
        F.trim(F.regexp_replace(without_urls, "[^a-z0-9]+", " ")), F.lit("")
    )


def tokenize(text: ColumnLike) -> Column:
    """Split text into an ordered array of tokens. Returns an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def hash_tokens(text: ColumnLike, n_buckets: int) -> Column:
    """Replace each token with its hash bucket name, bounding the vocabulary size without dropping tokens."""
    hashed = F.transform(
        tokenize(text),
        lambda x: F.concat(F.lit("b"), F.pmod(F.xxhash64(x), F.lit(n_buckets))),
    )
    return F.array_join(hashed, " ")


def count_symbols(text: ColumnLike, symbols: str = GRID_SYMBOLS) -> Column:
    """Count the occurrences of each of the given ASCII symbols."""
    n_bytes = F.octet_length(text)
    return F.transform(
        constant_array(symbols, "string"),
        lambda symbol: n_bytes - F.octet_length(F.replace(as_column(text), symbol)),
    )
