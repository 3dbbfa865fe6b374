"""Shared test helpers for input tables, result comparisons and query plan inspection."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.sources.schemas import TableSpec


def get_data_folder(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_table(
    folder: Path, table: TableSpec, rows: Iterable[Sequence], name: str | None = None
) -> str:
    """Write rows as a Parquet input table and return the folder path."""
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{name or table.name}.parquet"
    )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def assert_same_table(
    actual: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within the tolerance."""
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        actual.schema.simpleString() == schema.simpleString()
    ), f"{actual.schema} != {schema}"
    assert_same_rows(_to_tuples(actual.toArrow()), _to_tuples(expected), tolerance)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring order and comparing floats within the tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by pairwise comparison of positive and negative examples."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[None, labels == 0]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def fit_balanced_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced, L2-regularised logistic regression by Newton's method and return its probabilities."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.append(np.ones(features.shape[1]), 0)
    sample_weights = len(labels) / (2 * np.bincount(labels))[labels]
    coefs = np.zeros(len(penalty))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = (design.T * sample_weights * probs * (1 - probs)) @ design + np.diag(
            penalty
        )
        coefs -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (probs - labels)) + penalty * coefs
        )
    return probs


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float scalars first, so floating-point error cannot reorder keyed rows."""
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        (math.isnan(value), round(value, 6))
        for value in row
        if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, list | tuple):
        same_length = isinstance(actual, list | tuple) and len(actual) == len(expected)
        return same_length and (
            actual == expected
            or all(_is_close(a, b, tolerance) for a, b in zip(actual, expected))
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
