"""Read input tables and conform them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from plumbline.functions.columns import quoted
from plumbline.sources.files import exists, read_csv, require_path
from plumbline.sources.schemas import TableSpec

SUFFIXES = (".parquet", ".csv")
# Column name substrings that identify the value column of a sales time series.
VALUE_NAME_HINTS = ("sale", "revenue", "order")


def read_table(spark: SparkSession, source: str, table: TableSpec) -> DataFrame:
    """Read a table from Parquet or from CSV with a header row, and apply its declared schema.

    ``source`` is either a table path ending in ``.parquet`` or ``.csv``, or a directory
    containing ``<table name>.parquet`` or ``<table name>.csv``.
    """
    return conform_to_schema(read_raw_table(spark, source, table), table)


def read_raw_table(
    spark: SparkSession, source: str, table: TableSpec, *, infer_types: bool = False
) -> DataFrame:
    """Read all source columns with their original names. CSV columns are strings unless ``infer_types`` is set."""
    path = _resolve_table_path(spark, source.rstrip("/"), table)
    if path.endswith(".csv"):
        return read_csv(spark, path, multiline=table.free_text, infer_types=infer_types)
    return spark.read.parquet(path)


def read_with_extra_numeric_columns(
    spark: SparkSession, source: str, table: TableSpec
) -> DataFrame:
    """Read a table like :func:`read_table`, appending any undeclared numeric columns as doubles."""
    raw_df = read_raw_table(spark, source, table)
    declared_columns = {*table.columns, *table.aliases.values()}
    extra_columns = [
        name for name in raw_df.columns if name.lower() not in declared_columns
    ]
    schema = (
        read_raw_table(spark, source, table, infer_types=True).schema
        if extra_columns
        else {}
    )
    numeric_columns = {
        name: "double"
        for name in extra_columns
        if isinstance(schema[name].dataType, NumericType)
    }
    return conform_to_schema(
        raw_df, replace(table, columns={**table.columns, **numeric_columns})
    )


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select and cast the declared columns, ignoring the case and order of the input columns.

    Values that cannot be cast, such as fractional values in an integer column, become null.
    Raises ``ValueError`` if a required column is missing.
    """
    source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    select_exprs, missing = [], []
    for name, dtype in table.columns.items():
        source_column = source_columns.get(name.lower()) or source_columns.get(
            table.aliases.get(name)
        )
        if source_column:
            select_exprs.append(
                f"{_build_cast_sql(*source_column, dtype)} AS {quoted(name)}"
            )
        elif name in table.defaults:
            select_exprs.append(
                f"CAST({table.defaults[name]} AS {dtype}) AS {quoted(name)}"
            )
        else:
            missing.append(name)
    if missing:
        raise ValueError(f"{table.name} lacks required columns: {', '.join(missing)}")
    return df.selectExpr(*select_exprs)


def read_series_csv(
    spark: SparkSession, path: str, key: str, date: str
) -> tuple[DataFrame, str]:
    """Read time series from CSV. Return a ``(key, date, value)`` DataFrame and the value column's original name."""
    raw_df = read_csv(spark, path)
    candidates = [
        name
        for name in raw_df.columns
        if name.lower() not in (key.lower(), date.lower())
    ]
    value_column = pick_value_column(candidates)
    table = TableSpec(
        path, {key: "bigint", date: "date", value_column: "double"}, defaults={key: "0"}
    )
    return conform_to_schema(raw_df, table).toDF(key, date, "value"), value_column


def pick_value_column(
    candidates: Sequence[str], hints: Sequence[str] = VALUE_NAME_HINTS
) -> str:
    """Return the first candidate whose lowercased name contains a hint, falling back to the first candidate."""
    if not candidates:
        raise ValueError("There is no column to take the values from.")
    return next(
        (name for name in candidates if any(hint in name.lower() for hint in hints)),
        candidates[0],
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any named column is missing, so that a misspelt rule is not silently skipped."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"Unknown columns: {', '.join(missing)}")


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if it is empty."""
    if df.isEmpty():
        raise ValueError(f"There are no rows in {description}.")
    return df


def _resolve_table_path(spark: SparkSession, source: str, table: TableSpec) -> str:
    if source.endswith(SUFFIXES):
        return require_path(spark, source, table.name)
    for suffix in SUFFIXES:
        if exists(spark, path := f"{source}/{table.name}{suffix}"):
            return path
    raise FileNotFoundError(f"No {table.name}.parquet or {table.name}.csv in {source}")


def _build_cast_sql(name: str, source_type: str, target_type: str) -> str:
    column = quoted(name)
    if source_type == target_type:
        return column
    if source_type == "string" and target_type.startswith("array"):
        return f"from_json({column}, '{target_type}')"
    if source_type == "string" and target_type in ("int", "bigint"):
        # Tools without a nullable integer type export integers as "3.0".
        integer_sql = f"regexp_replace({column}, '[.]0*$', '')"
        return f"coalesce(try_cast({column} AS {target_type}), try_cast({integer_sql} AS {target_type}))"
    if source_type.startswith(("double", "float", "decimal")) and target_type in (
        "int",
        "bigint",
    ):
        return f"IF(try_cast({column} AS {target_type}) = {column}, try_cast({column} AS {target_type}), NULL)"
    return f"try_cast({column} AS {target_type})"
