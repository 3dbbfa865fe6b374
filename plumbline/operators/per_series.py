"""Per-series model fitting for many daily time series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions.columns import ColumnLike
from plumbline.runtime import deal_by


def pack_series(
    series: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Aggregate each gap-free series into one row with its date-ordered ``values`` and its ``last_date``.

    A series has one value per calendar day, so a row takes 3 kB per year of history regardless
    of the raw data volume.
    """
    values = F.sort_array(F.collect_list(F.struct(date_col, value_col)))[value_col]
    return (
        deal_by(series, keys)
        .groupBy(*keys)
        .agg(values.alias("values"), F.max(date_col).alias("last_date"))
    )


def with_fit(
    df: DataFrame, fit_fn: Callable[..., tuple], schema: str, *input_cols: ColumnLike
) -> DataFrame:
    """Apply ``fit_fn`` to each row's ``input_cols`` and add the results as the columns defined by ``schema``."""
    return_type = StructType.fromDDL(schema)

    def fit_batch(*columns: pd.Series) -> pd.DataFrame:
        # Suppress NumPy warnings: overflow shows up in the affected series' result, not in the executor log.
        with np.errstate(all="ignore"):
            return pd.DataFrame(
                [fit_fn(*row) for row in zip(*columns)],
                columns=return_type.names,
                dtype=object,
            )

    # Marked non-deterministic only so that the optimiser never evaluates a fit twice.
    fit_result = F.pandas_udf(fit_batch, return_type).asNondeterministic()(*input_cols)
    return df.withColumn("_fit", fit_result).select(*df.columns, "_fit.*")
