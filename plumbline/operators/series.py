"""Resampling multiple time series to a regular grid.

Raw rows are always aggregated to one row per key and time first, which distributes hot keys
across the cluster. Windows are partitioned by key only after that, so the rows per task are
bounded by the date range rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.columns import quoted
from plumbline.functions.numbers import finite_or_null
from plumbline.operators.groups import join_groups
from plumbline.operators.profiling import profile_intervals
from plumbline.runtime import deal_by

# Generate the grid in blocks of this many steps so an outlier date cannot create one huge array.
BLOCK_STEPS = 10_000
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def build_over_clause(keys: Sequence[str], order: str, frame: str = "") -> str:
    """Build the ``OVER`` clause for a series. Wide projections are much cheaper to build as SQL strings."""
    partition = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    return f"OVER ({partition} ORDER BY {quoted(order)} {frame})"


def fill_series_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step: str,
    *,
    interpolate: Sequence[str] = (),
    forward: Sequence[str] = (),
    backward: Sequence[str] = (),
    until: str | None = None,
    overlap: int | None = None,
) -> DataFrame:
    """Insert rows for the missing steps of each series, flagged by ``is_gap``, and fill missing values.

    ``df`` must have at most one row per key and integer ``step``. The grid runs from a series'
    first step to its last, or to the step in the ``until`` column. Columns in ``interpolate``
    are linearly interpolated between the nearest non-null values, using the nearest value at
    either end. Columns in ``forward`` are forward-filled and those in ``backward`` are
    backward-filled. All other columns are null in the inserted rows.

    Each row is exploded to cover the gap after it, which takes one sort and no calendar join. The
    result stays partitioned by key unless ``overlap`` is set, in which case it is repartitioned by
    key and block id (``_block``) before the rows are generated. Each block also repeats the last
    ``overlap`` steps of the previous block as lookback for window functions.
    """
    step_sql = quoted(step)
    window = build_over_clause(keys, step)
    running_window = build_over_clause(keys, step, "ROWS UNBOUNDED PRECEDING")
    window_exprs = [
        f"coalesce(lead({step_sql}) {window} - 1, {quoted(until or step)}) AS _gap_end"
    ]
    pruned_exprs, fill_exprs = [], []
    for i, name in enumerate(
        name for name in df.columns if name not in (*keys, step, until)
    ):
        column = quoted(name)
        prev_val, next_val, prev_step, next_step = (
            f"_{part}_{i}" for part in ("before", "after", "since", "till")
        )
        candidates, neighbour_exprs = [f"IF(_step = {step_sql}, {column}, NULL)"], {}
        if name in interpolate:
            observed_step = f"IF({column} IS NULL, NULL, {step_sql})"
            neighbour_exprs[prev_step] = (
                f"last({observed_step}) IGNORE NULLS {running_window}"
            )
            neighbour_exprs[next_step] = f"lead({observed_step}) IGNORE NULLS {window}"
            candidates.append(
                f"{prev_val} + ({next_val} - {prev_val}) / ({next_step} - {prev_step}) * (_step - {prev_step})"
            )
        if name in (*interpolate, *forward):
            neighbour_exprs[prev_val] = f"last({column}) IGNORE NULLS {running_window}"
            candidates.append(prev_val)
        if name in (*interpolate, *backward):
            neighbour_exprs[next_val] = f"lead({column}) IGNORE NULLS {window}"
            candidates.append(next_val)
        window_exprs += [
            f"{expr} AS {alias}" for alias, expr in neighbour_exprs.items()
        ]
        # Null out neighbour values on rows with nothing to fill to reduce shuffle size.
        pruned_exprs += [
            f"IF({column} IS NULL OR _gap_end > {step_sql}, {alias}, NULL) AS {alias}"
            for alias in neighbour_exprs
        ]
        fill_exprs.append(f"coalesce({', '.join(candidates)}) AS {column}")
    lookback = overlap or 0
    block_keys = [] if overlap is None else ["_block"]
    segments = (
        deal_by(df, keys)
        .selectExpr("*", *window_exprs)
        .selectExpr(*map(quoted, df.columns), "_gap_end", *pruned_exprs)
        .selectExpr(
            "*",
            f"explode(sequence({block_id_sql(step_sql)}, {block_id_sql(f'_gap_end + {lookback}')})) AS _block",
        )
    )
    block_start = f"_block * {BLOCK_STEPS} - {lookback}"
    block_end = f"(_block + 1) * {BLOCK_STEPS} - 1"
    return (
        (deal_by(segments, [*keys, *block_keys]) if block_keys else segments)
        .selectExpr(
            "*",
            f"explode(sequence(greatest({step_sql}, {block_start}), least(_gap_end, {block_end}))) AS _step",
        )
        .selectExpr(
            *map(quoted, keys),
            *block_keys,
            f"_step AS {step_sql}",
            *fill_exprs,
            f"_step > {step_sql} AS is_gap",
        )
    )


def block_id_sql(step: str) -> str:
    """Return the SQL expression for a step's block id."""
    return f"floor(({step}) / {BLOCK_STEPS})"


def aggregate_daily_totals(
    df: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Compute row counts and the sum of finite values (null if there are none) per key and day.

    Rows with a null timestamp are dropped. Supports both batch and streaming DataFrames.
    """
    finite_value = finite_or_null(value)
    return (
        df.filter(F.col(time).isNotNull())
        .groupBy(*keys, F.col(time).cast("date").alias(time))
        .agg(
            F.sum(finite_value).alias(value),
            F.count("*").alias("n_postings"),
            F.count_if(finite_value.isNull()).alias("n_missing"),
        )
    )


def clean_daily_series(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    *,
    in_blocks: bool = False,
) -> DataFrame:
    """Resample to one row per key and calendar day, interpolating missing days and flagging them ``is_filled``.

    Keys with no finite values cannot be interpolated and are dropped. ``in_blocks`` splits a long series
    across tasks; leave it disabled if the next step needs each series in a single partition.
    """
    totals = aggregate_daily_totals(df, keys, time, value).select(
        *keys, F.unix_date(time).alias("_day"), value, F.isnull(value).alias("_unknown")
    )
    day = F.date_from_unix_date(F.col("_day").cast("int"))
    return (
        fill_series_gaps(
            totals, keys, "_day", interpolate=[value], overlap=0 if in_blocks else None
        )
        .filter(F.col(value).isNotNull())
        .select(
            *keys, day.alias(time), value, F.expr("is_gap OR _unknown AS is_filled")
        )
    )


def fill_report(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Report how many days :func:`clean_daily_series` returns and fills per key, and whether it drops the key."""
    daily_counts = df.groupBy(*keys, F.col(time).cast("date").alias("day")).agg(
        F.count(finite_or_null(value)).alias("known")
    )
    return (
        daily_counts.groupBy(*keys)
        .agg(
            F.expr("datediff(max(day), min(day)) + 1L AS span"),
            F.expr("count_if(day IS NOT NULL AND known > 0) AS known"),
        )
        .selectExpr(
            *map(quoted, keys),
            "IF(known = 0, 0, span) AS n_days",
            "IF(known = 0, 0, span - known) AS n_filled",
            "known = 0 AS left_out",
        )
    )


def profile_series(
    df: DataFrame, keys: Sequence[str], date: str, value: str
) -> DataFrame:
    """Return each series' row and missing counts, mean, date range, most frequent interval and regularity."""
    finite_value = finite_or_null(value)
    summary = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(finite_value.isNull()).alias("n_missing"),
        F.avg(finite_value).alias("mean_value"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    intervals = profile_intervals(
        df, keys, F.unix_date(date), count_repeats=False
    ).selectExpr(
        *map(quoted, keys),
        "int(usual_gap) AS step_days",
        "IF(n_times > 1, n_irregular = 0, NULL) AS is_regular",
    )
    return join_groups(summary, intervals, keys, "left")


def align_year_over_year(
    series: DataFrame, keys: Sequence[str], date: str, value: str
) -> DataFrame:
    """Align the first two calendar years of each daily series by row position within the year."""
    year = F.year(date)
    ranked = (
        series.withColumn("first_year", F.min(year).over(Window.partitionBy(*keys)))
        .filter(year <= F.col("first_year") + 1)
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*keys, year).orderBy(date)),
        )
    )
    pivot_exprs = [
        F.max(F.when(year == F.col("first_year") + offset, F.col(source))).alias(
            f"{prefix}_{name}"
        )
        for offset, prefix in enumerate(("first", "second"))
        for name, source in (("date", date), (value, value))
    ]
    return ranked.groupBy(*keys, "position", "first_year").agg(*pivot_exprs)
