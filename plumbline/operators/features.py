"""Feature column selection and assembly into a single array column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plumbline.functions.columns import quoted


def get_numeric_columns(
    df: DataFrame, prefix: str = "", exclude: Sequence[str] = ()
) -> list[str]:
    """Return the numeric column names that start with ``prefix`` and are not in ``exclude``, in schema order."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [
        name for name in numeric_cols if name.startswith(prefix) and name not in exclude
    ]


def feature_array(columns: Sequence[str]) -> Column:
    """Assemble the columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")
