"""Helpers for column references and literal expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def constant_array(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expensive expression."""
    return F.explode(F.array(value))
