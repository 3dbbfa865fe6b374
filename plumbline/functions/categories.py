"""Column expressions for label validation, value mapping and binning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, as_column
from plumbline.functions.text import trim_whitespace

BINARY_LABELS = (0, 1)


def is_valid_label(label_col: str, classes: Sequence[Any] = BINARY_LABELS) -> Column:
    """Check that the label is in ``classes``. Returns null for a null label."""
    return F.col(label_col).isin(*classes)


def map_values(
    value: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value by exact match. Returns ``default`` for null and unmapped values."""
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, as_column(value)), F.lit(default))


def encode_by_first_letter(
    text: ColumnLike, codes: Mapping[str, int], default: int = -1
) -> Column:
    """Encode a free-text category by its first letter, ignoring case."""
    case_insensitive_codes = {
        case(letter): code
        for letter, code in codes.items()
        for case in (str.upper, str.lower)
    }
    return map_values(
        F.substring(trim_whitespace(text), 1, 1), case_insensitive_codes, default
    )


def fill_null_with_unknown(value: ColumnLike) -> Column:
    """Replace null categories with 'unknown' so that they are reported as a group."""
    return F.coalesce(value, F.lit("unknown"))


def tier(value: ColumnLike, edges: Sequence[float], names: Sequence[str]) -> Column:
    """Return the name of the right-closed bin containing the value, or null if it is out of range."""
    if len(edges) != len(names) + 1:
        raise ValueError("There must be one more edge than there are names.")
    value = as_column(value)
    result = F.when(value <= edges[0], F.lit(None))
    for upper, name in zip(edges[1:], names):
        result = result.when(value <= upper, name)
    return result
