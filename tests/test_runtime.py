"""Test runtime behaviour: checkpointing, broadcast size checks, task retries and physical plans."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from plumbline.models.arima import Arima
from plumbline.operators.forecasting import fit_holdout_models
from plumbline.operators.ordering import with_position
from plumbline.plans import chats, sales, scans, scores
from plumbline.plans.sales.series import load_daily_series, pack_sales_series
from plumbline.runtime import (
    broadcast_if_small,
    materialize,
    materialize_columnar,
    get_shared_dir,
    run_concurrently,
    repartition_small_scan,
)
from tests.support import get_physical_plan, collect_sorted_rows


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def list_checkpoint_files(spark):
    return set(Path(get_shared_dir(spark)).glob("*/rdd-*/part-*"))


def test_cluster_requires_checkpoint_dir():
    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_materialize_uses_reliable_checkpoint(spark):
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(5)).rdd.toDebugString().decode()
    )


def test_positions_are_correct_after_task_retries(spark, many_slices):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_once, df.schema)

    positions_df = inject_task_failure(
        with_position(
            inject_task_failure(spark.range(0, 300, 1, 2)), [], ["id"]
        ).coalesce(2)
    )
    assert collect_sorted_rows(positions_df, "id", "position") == [
        (row_id, row_id + 1) for row_id in range(300)
    ]


def test_broadcast_hint_respects_row_limit(spark):
    plans = [
        broadcast_if_small(spark.range(10), limit)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
        for limit in (10, 9)
    ]
    assert ["broadcast" in plan for plan in plans] == [True, False]


def test_broadcast_hint_is_skipped_for_few_rows_with_large_strings(spark):
    texts_df = spark.range(40).selectExpr("repeat('x', 1000000 + int(id)) AS text")
    assert (
        "broadcast"
        not in broadcast_if_small(texts_df)._jdf.queryExecution().analyzed().toString()
    )


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.range(0, 100, 1, 64), "id")
    )
    assert "Exchange" in get_physical_plan(
        repartition_small_scan(spark.range(0, 100, 1, 1), "id")
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (sales.order_revenue_backtest, 2),
        (sales.sales_seasonal_decompose, 2),
        (sales.sales_autocorrelation, 2),
        (
            lambda *args: fit_holdout_models(
                pack_sales_series(load_daily_series(*args)), {"arima": Arima((1, 1, 1))}
            ),
            2,
        ),
        (scores.score_fleet_cost_curve, 2),
        (scans.scan_hidden_features, 1),
    ],
)
def test_queries_reuse_partitioning_across_steps(spark, small_tables, query, shuffles):
    assert (
        get_physical_plan(query(spark, small_tables)).count("- Exchange ") == shuffles
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    scan = get_physical_plan(scores.score_fleet_cost_curve(spark, small_tables)).split(
        "FileScan"
    )[1]
    assert "GreaterThanOrEqual(score,0.0)" in scan and "segment" not in scan


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables):
    assert "row_number(), 10, Partial" in get_physical_plan(
        chats.chat_last_sequences(spark, small_tables)
    )


def test_pixels_are_scored_once_and_never_shuffled(spark, small_tables):
    after_shuffle, before_shuffle = get_physical_plan(
        scans.scan_hidden_features(spark, small_tables)
    ).split("- Exchange ")
    assert (
        "pixels" not in after_shuffle and before_shuffle.count("ArrowEvalPython") == 1
    )


def test_materialize_columnar_preserves_values_partitions_and_order(spark):
    df = (
        spark.range(0, 50, 1, 4)
        .filter("id > 15")
        .selectExpr("id", "nullif(id % 3, 0) / 7 AS x", "string(id) AS s")
    )
    assert materialize_columnar(df).rdd.glom().collect() == df.rdd.glom().collect()
