"""Test table operators against pandas and NumPy, using groups that span multiple partitions."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from plumbline.operators import (
    cleaning,
    distributions,
    evaluation,
    groups,
    ordering,
    profiling,
    series,
)
from plumbline.operators.diagnostics import decompose_series
from plumbline.operators.preview import sample_deterministically
from plumbline.operators.rebalancing import sample_class_balanced, oversample_positives
from plumbline.operators.scaling import Standardizer
from plumbline.operators.series import fill_series_gaps
from plumbline.operators.splits import ordered_split, stratified_split
from plumbline.runtime import create_local_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data: a hot key with about half the rows, a null key and several low-frequency keys."""
    rng = np.random.default_rng(1)
    keys = rng.choice(np.array(["hot"] * 8 + [None, *"abcwxyz"], object), 600)
    return pd.DataFrame(
        {"key": keys, "id": np.arange(600) * 7, "value": rng.integers(0, 40, 600)}
    )


def collect_column_by_id(df, column):
    return df.toPandas().sort_values("id")[column].fillna(-1).tolist()


def test_ordering_operators_match_pandas_across_partitions(spark, skewed):
    df = spark.createDataFrame(skewed.sample(frac=1, random_state=0))
    grouped = skewed.groupby("key", dropna=False)
    positions_df = ordering.with_position(df, ["key"], ["id"])
    assert (
        collect_column_by_id(positions_df, "position")
        == (grouped.cumcount() + 1).tolist()
    )
    assert (
        collect_column_by_id(positions_df, "group_size")
        == grouped["id"].transform("size").tolist()
    )
    sums_df = ordering.with_running_sums(df, ["key"], ["id"], {"so_far": "value"})
    assert collect_column_by_id(sums_df, "so_far") == grouped["value"].cumsum().tolist()
    assert (
        collect_column_by_id(sums_df, "so_far_total")
        == grouped["value"].transform("sum").tolist()
    )
    lagged_df = ordering.with_lag(df, ["key"], ["id"], "value")
    assert (
        collect_column_by_id(lagged_df, "previous")
        == grouped["value"].shift(fill_value=-1).tolist()
    )
    expected_max = grouped["value"].transform(
        lambda values: values.cummax().shift(fill_value=-1)
    )
    assert (
        collect_column_by_id(
            ordering.with_preceding_max(df, ["key"], ["id"], "value"), "earlier_max"
        )
        == expected_max.tolist()
    )


def test_hot_key_spans_multiple_partitions(spark, skewed):
    sums_df = ordering.with_running_sums(
        spark.createDataFrame(skewed), ["key"], ["id"], {"so_far": "value"}
    )
    tasks = sums_df.select(
        "key", "so_far", F.spark_partition_id().alias("task")
    ).toPandas()
    assert tasks[tasks.key == "hot"].task.nunique() > 1


@pytest.mark.parametrize("distinct", [3, 10_000])
def test_percentiles_match_numpy(spark, distinct):
    rng = np.random.default_rng(distinct)
    samples = {
        size: rng.integers(0, distinct, size).tolist()
        for size in (1, 2, 7, 100, 101, 102, 1501)
    }
    df = create_local_df(
        spark,
        [(size, value) for size, values in samples.items() for value in values],
        "key int, x int",
    )
    result_df = distributions.compute_percentiles(
        distributions.compute_cumulative_counts(df, ["key"], "x"), ["key"], range(101)
    )
    expected = [
        (size, p, float(np.percentile(values, p)))
        for size, values in samples.items()
        for p in range(101)
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_gap_fill_applies_per_column_strategy(spark):
    points = [
        (0, step, *[value] * 4)
        for step, value in [(0, None), (1, 10.0), (2, None), (4, 40.0), (5, None)]
    ]
    df = create_local_df(
        spark, points, "key int, step int, a double, b double, c double, d double"
    )
    filled_df = fill_series_gaps(
        df, ["key"], "step", interpolate=["a"], forward=["b", "c"], backward=["c"]
    )
    assert collect_sorted_rows(filled_df.drop("key")) == [
        (0, 10.0, None, 10.0, None, False),
        (1, 10.0, 10.0, 10.0, 10.0, False),
        (2, 20.0, 10.0, 10.0, None, False),
        (3, 30.0, 10.0, 10.0, None, True),
        (4, 40.0, 40.0, 40.0, 40.0, False),
        (5, 40.0, 40.0, 40.0, None, False),
    ]


def test_gap_fill_shuffles_neighbour_values_only_for_rows_at_gaps(spark, monkeypatch):
    points = [
        (0, step, None if step == 3 else float(step)) for step in range(10) if step != 7
    ]
    df = create_local_df(spark, points, "key int, step int, x double")
    shuffle_inputs = []
    monkeypatch.setattr(
        series,
        "deal_by",
        lambda input_df, keys: shuffle_inputs.append(input_df)
        or input_df.repartition(*keys),
    )
    filled_df = fill_series_gaps(df, ["key"], "step", interpolate=["x"], overlap=0)
    assert collect_sorted_rows(filled_df, "step", "x") == [
        (step, step) for step in range(10)
    ]
    assert collect_sorted_rows(
        shuffle_inputs[-1].dropna("all", subset=["_before_0", "_after_0"]), "step"
    ) == [(3,), (6,)]


def test_gap_fill_covers_every_step_of_long_gap(spark):
    df = create_local_df(
        spark, [(0, 0, 0.0), (0, 25_000, 25_000.0)], "key int, step int, x double"
    )
    filled_df = fill_series_gaps(df, ["key"], "step", interpolate=["x"])
    assert tuple(
        filled_df.selectExpr(
            "count(*)", "count(DISTINCT step)", "every(x = step)"
        ).first()
    ) == (
        25_001,
        25_001,
        True,
    )


def test_decomposition_with_even_period_recovers_components(spark):
    season = [3.0, -1.0, 0.0, -2.0]
    rows = [
        (0, date(2022, 1, 1) + timedelta(day), 0.5 * day + season[day % 4])
        for day in range(21)
    ]
    components_df = decompose_series(
        create_local_df(spark, rows, "key int, day date, x double"),
        ["key"],
        "day",
        "x",
        4,
    )
    assert_same_rows(
        collect_sorted_rows(components_df),
        [(*row, 0.5 * day, season[day % 4], 0.0) for day, row in enumerate(rows)],
    )


CLEANING_RULES = cleaning.CleaningRules(
    "label", ranges={"x": (0, 10)}, medians=["x"], modes=["kind"]
)


def test_cleaning_logs_each_step(spark):
    rows = [
        (1, "b", 0),
        (1, "b", 0),
        (2, "b", 1),
        (3, "a", 0),
        (10, "a", 7),
        (11, None, 1),
        (None, "c", None),
    ]
    cleaned = cleaning.clean_table(
        create_local_df(spark, rows, "x int, kind string, label int"), CLEANING_RULES
    )
    assert sorted(cleaned.rows.collect()) == [
        (1.0, "b", 0),
        (2.0, "b", 1),
        (2.5, "a", 1),
        (3.0, "a", 0),
    ]
    assert collect_sorted_rows(cleaned.log()) == [
        (1, "drop_repeated_rows", None, 1, None),
        (2, "null_out_of_range", "x", 1, None),
        (3, "fill_median", "x", 2, "2.5"),
        (4, "fill_mode", "kind", 1, "a"),
        (5, "drop_invalid_label", "label", 2, None),
    ]


def test_cleaning_and_audit_raise_on_unfilled_nulls_or_unknown_columns(spark):
    df = create_local_df(
        spark, [(99, "a", 0, None)], "x int, kind string, label int, other int"
    )
    with pytest.raises(ValueError, match="no value to fill from in x"):
        cleaning.clean_table(df, CLEANING_RULES)
    with pytest.raises(SparkRuntimeException, match="A null remains in other"):
        cleaning.clean_table(df, cleaning.CleaningRules("label")).rows.collect()
    with pytest.raises(ValueError, match="Unknown columns: y"):
        profiling.audit_table(df, {"y": (0, 1)}, ["kind"], "label")


def test_counts_duplicates_by_row_or_key(spark):
    df = create_local_df(spark, [(1, None), (1, None), (1, 2), (2, 2)], "a int, b int")
    assert [
        profiling.count_duplicates(df, keys).first().n for keys in (None, ["a"])
    ] == [1, 2]


def test_matrices_include_all_cells_for_empty_input(spark):
    empty_df = create_local_df(spark, [], "key string, label int, predicted int")
    assert (
        collect_sorted_rows(
            distributions.compute_correlation_matrix(empty_df, ["label", "predicted"]),
            "n",
            "r",
        )
        == [(0, None)] * 4
    )
    matrix_df = evaluation.confusion_matrix(
        empty_df, ["key"], [0, 1], create_local_df(spark, [("a",)], "key string")
    )
    assert collect_sorted_rows(matrix_df, "n", "row_share") == [(0, 0.0)] * 4


def test_restored_scaler_applies_fitted_statistics(spark):
    scaler = Standardizer.fit(
        create_local_df(spark, [(1, 5), (3, 5)], "a int, b int"), ["b", "a"]
    )
    restored = Standardizer.from_frame(scaler.to_frame(spark))
    assert create_local_df(spark, [(4, 7)], "a int, b int").select(
        restored.features()
    ).first()[0] == [2.0, 2.0]


def test_stratified_split_has_exact_sizes_regardless_of_partitioning(spark):
    df = spark.range(1003).selectExpr(
        "id", "CASE WHEN id < 900 THEN 0 WHEN id < 1001 THEN 1 END AS label"
    )
    split, repartitioned, reseeded = (
        stratified_split(input_df, "id", "label", validation=0.1, seed=seed)
        .toPandas()
        .sort_values("id", ignore_index=True)
        for input_df, seed in ((df, 1), (df.repartition(5), 1), (df, 2))
    )
    assert split.groupby(["label", "split"]).size().tolist() == [
        180,
        648,
        72,
        21,
        72,
        8,
    ]
    assert split.split[1001:].tolist() == ["new", "new"]
    assert split.equals(repartitioned) and not split.equals(reseeded)
    assert 60 < (split.split[:450] == "test").sum() < 120


@pytest.mark.parametrize(("rows", "train"), [(0, 0), (1, 0), (5, 4), (14, 11)])
def test_ordered_split_assigns_lowest_ids_to_train(spark, rows, train):
    split_df = ordered_split(
        spark.range(rows).withColumn("label", F.lit(1)), "id", "label"
    )
    assert [name for _, name in collect_sorted_rows(split_df, "id", "split")] == [
        "train"
    ] * train + ["test"] * (rows - train)


@pytest.mark.parametrize(
    ("negatives", "positives", "copies"),
    [(10, 10, 2), (35, 10, 3), (2500, 1, 2500), (4, 0, 0)],
)
def test_oversampling_replicates_all_positives_equally(
    spark, negatives, positives, copies
):
    df = spark.range(negatives + positives).selectExpr(
        "id", f"int(id < {positives}) AS label"
    )
    expected = [
        (row_id, copy_no) for row_id in range(positives) for copy_no in range(copies)
    ]
    expected += [(row_id, 0) for row_id in range(positives, positives + negatives)]
    assert (
        collect_sorted_rows(oversample_positives(df, "label"), "id", "copy_no")
        == expected
    )


def test_balanced_sampling_equalizes_classes_deterministically(spark):
    df = spark.range(3001).selectExpr(
        "id", "IF(id < 2900, 'a', IF(id < 3000, 'b', 'other')) AS label"
    )
    sampled = (
        sample_class_balanced(df, "id", "label", "abc")
        .toPandas()
        .sort_values("id", ignore_index=True)
    )
    class_totals = sampled.groupby("label")[["weight", "copies"]].sum()
    assert np.allclose(class_totals.weight, 1500) and np.allclose(
        class_totals.copies, 1500, atol=5 * 1500**0.5
    )
    assert sampled.copies.sum() == 3000
    assert sampled[sampled.label == "a"].copies.var() == pytest.approx(
        1500 / 2900, rel=0.2
    )
    assert (
        collect_column_by_id(
            sample_class_balanced(df.repartition(3), "id", "label", "abc"), "copies"
        )
        == sampled.copies.tolist()
    )
    assert sample_class_balanced(df, "id", "label", "xy").isEmpty()


def test_sample_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            sample_deterministically(spark.range(0, 500, 1, n_partitions), "id", 8)
        )
        for n_partitions in (1, 6)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_for_large_lookup_matches_broadcast_join(spark, monkeypatch, how):
    skewed_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (-1, "e")],
        "key long, value string",
    )
    broadcast_df = groups.SkewJoinLookup(lookup_df).join(skewed_df, ["key"], how)
    monkeypatch.setattr(groups, "is_small", lambda _: False)
    salted_df = groups.SkewJoinLookup(lookup_df).join(skewed_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        broadcast_df
    ) and "_salt" in get_physical_plan(salted_df)
