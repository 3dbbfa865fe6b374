"""Tests for jobs that accept user-defined columns and settings, using brute-force reference computations."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from plumbline.operators.calibration import fit_temperatures
from plumbline.plans import hospital, posts, sales, scans
from plumbline.plans.scans.supplied import CONDITIONS
from plumbline.runtime import create_local_df
from plumbline.sources.schemas import DAILY_SALES
from tests.support import (
    assert_same_rows,
    auc,
    fit_balanced_logistic_regression,
    collect_sorted_rows,
    write_table,
)
from tests.test_risk_jobs import PERCENT_THRESHOLDS, find_min_cost_threshold

START_TIME = datetime(2023, 1, 1)


def test_safety_stock_scales_with_forecast_error_of_configured_arima_orders(
    spark, tmp_path
):
    week = [100.0, 120, 140, 160, 180, 200, 220]
    series = {1: week * 4 + [2 * x for x in week * 9][:60], 2: [0.0] * 90, 3: week}
    days = [date(2022, 1, 1) + timedelta(day) for day in range(90)]
    rows = [
        (store, day, float(x))
        for store, values in series.items()
        for day, x in zip(days, values)
    ]
    source = write_table(tmp_path, DAILY_SALES, rows)
    mean_sales = np.mean(series[1][-60:])
    models = ["b=(0,0,0)(0,1,0)7", "a=(0, 0, 0)(0, 1, 0)14", "zero=(0,0,0)"]
    assert_same_rows(
        collect_sorted_rows(
            sales.sales_safety_stock_job(
                spark, source, str(tmp_path / "out"), models=models
            )
        ),
        [
            (1, "a", 50.0, mean_sales, mean_sales / 2, True),
            (1, "b", 50.0, mean_sales, mean_sales / 2, False),
            (1, "zero", 100.0, mean_sales, mean_sales, False),
            *((2, name, None, 0.0, None, False) for name in ("a", "b", "zero")),
        ],
    )
    assert len(pd.read_parquet(tmp_path / "out/forecasts")) == 2 * 3 * 60
    with pytest.raises(ValueError, match="is not written like"):
        sales.sales_safety_stock_job(spark, source, models=["bad=(1,1)"])


def test_default_safety_stock_models_are_accurate(spark, tables):
    assert (
        sales.sales_safety_stock_job(spark, tables)
        .toPandas()
        .groupby("model")
        .mape.median()
        .max()
        < 15
    )


def test_each_quarter_is_scored_by_model_fitted_on_prior_quarters(
    spark, small_tables, tmp_path
):
    records = pd.read_parquet(f"{small_tables}/hospital_records.parquet")
    records.assign(
        ward_size=(records.record_id % 7).where(records.record_id % 5 > 0), note="x"
    ).to_csv(tmp_path / "hospital_records.csv", index=False)
    settings = {
        "exclude": ["record_id", "patient_id", "gender"],
        "miss_cost": 3,
        "false_alarm_cost": 2,
    }
    risks = hospital.readmission_monitoring_job(
        spark, str(tmp_path), str(tmp_path / "out"), **settings
    ).toPandas()
    clean = (
        hospital.hospital_clean_table(spark, str(tmp_path))
        .toPandas()
        .set_index("record_id")
    )
    feature_cols = [
        "age",
        "bmi",
        "length_of_stay_days",
        "num_prev_admissions",
        "hba1c",
        "ward_size",
    ]
    assert set(pd.read_parquet(tmp_path / "out/quarters").features.map(tuple)) == {
        tuple(feature_cols)
    }
    for quarter, group in risks.groupby("quarter"):
        train = clean[clean.admission_date < quarter]
        scaled = (
            (clean[feature_cols] - train[feature_cols].mean())
            / train[feature_cols].std(ddof=0)
        ).assign(one=1.0)
        features = scaled.loc[train.index, feature_cols].to_numpy()
        labels = train.readmitted_30d.to_numpy()
        train_probs = fit_balanced_logistic_regression(features, labels)
        coefs = np.linalg.lstsq(
            scaled.loc[train.index], np.log(train_probs / (1 - train_probs))
        )[0]
        assert np.allclose(
            group.probability,
            1 / (1 + np.exp(-scaled.loc[group.record_id] @ coefs)),
            atol=1e-6,
        )
        assert set(group.threshold) == {
            find_min_cost_threshold(
                PERCENT_THRESHOLDS, train.readmitted_30d, train_probs, 3, 2
            )
        }
        assert np.allclose(
            group.miss_rate,
            (group.probability < group.threshold)[group.label == 1].mean(),
        )
    assert risks.retrain.equals(risks.miss_rate > 0.1)
    assert len(risks) + pd.read_parquet(
        tmp_path / "out/unscored_quarters"
    ).n_records.sum() == len(clean)


def test_segment_metrics_aggregate_decisions_on_latest_posts(spark, tables, tmp_path):
    segments_df = posts.post_segment_monitoring_job(
        spark, tables, str(tmp_path), score_threshold=0.6
    )
    valid_ids = posts.post_clean_text(spark, tables).select("post_id").toPandas()
    raw_posts = valid_ids.merge(pd.read_parquet(f"{tables}/social_posts.parquet"))
    expected = []
    for label_col, decisions in pd.read_parquet(tmp_path / "decisions").groupby(
        "label_column"
    ):
        ids = sorted(raw_posts.post_id[raw_posts[label_col].isin([0, 1])])
        assert sorted(decisions.post_id) == ids[len(ids) * 4 // 5 :]
        assert decisions.stage.eq("classifier").equals(decisions.probability >= 0.6)
        assert auc(decisions.label, decisions.probability) > 0.7
        for dimension in ("lang", "platform"):
            for segment, group in decisions.groupby(
                decisions[dimension].fillna("unknown")
            ):
                flag_counts = [
                    group.stage.eq(stage).sum()
                    for stage in ("classifier", "similarity")
                ]
                true_positives = group.label[group.stage != "cleared"].sum()
                precision_recall = true_positives / max(
                    sum(flag_counts), 1
                ), true_positives / max(group.label.sum(), 1)
                counts = len(group), group.label.sum()
                expected.append(
                    (
                        label_col,
                        dimension,
                        segment,
                        *counts,
                        group.probability.mean(),
                        *flag_counts,
                        *precision_recall,
                    )
                )
    assert_same_rows(collect_sorted_rows(segments_df), expected)


def test_fit_temperatures_handles_search_bounds_and_tied_logits(spark):
    rows = [
        ("right", [900.0, 0.0], 0),
        ("wrong", [1.0, 0.0], 1),
        ("flat", [2.0, 2.0], 1),
    ]
    rows += [("three in four", [2.0, 0.0], label) for label in (0, 0, 0, 1)]
    actual = fit_temperatures(
        create_local_df(spark, rows, "name string, scores array<double>, truth int"),
        "name",
    )
    assert actual == pytest.approx(
        {"right": 0.05, "wrong": 20, "flat": 1, "three in four": 2 / np.log(3)},
        rel=1e-8,
    )


def test_calibration_minimises_log_loss_and_preserves_predictions(
    spark, tables, tmp_path
):
    calibrated_df = scans.scan_calibration_job(spark, tables, str(tmp_path))
    labels = pd.read_parquet(
        f"{tables}/xray_scans.parquet", columns=["scan_id", "label"]
    ).drop_duplicates()
    uncalibrated = (
        scans.scan_batch_score(spark, tables)
        .drop("confidence")
        .toPandas()
        .merge(labels)
    )
    joined = calibrated_df.toPandas().merge(
        uncalibrated, on=["network", "scan_id", "predicted"]
    )
    assert len(joined) == len(uncalibrated) and np.allclose(
        joined.raw_confidence, joined.probabilities.map(max)
    )
    for (_, temperature), group in joined[joined.label.isin(CONDITIONS)].groupby(
        ["network", "temperature"]
    ):
        scaled = np.stack(group.probabilities) ** (
            1 / (temperature * np.array([1, 0.999, 1.001]))[:, None, None]
        )
        probs = scaled / scaled.sum(axis=2, keepdims=True)
        assert (
            np.log(probs[:, np.arange(len(group)), group.label.map(CONDITIONS.index)])
            .sum(axis=1)
            .argmax()
            == 0
        )
        assert np.allclose(group.confidence, probs[0].max(axis=1))
    triage_df = scans.scan_triage_report(spark, tables).where("predicted IS NOT NULL")
    assert collect_sorted_rows(
        calibrated_df, "network", "scan_id", "raw_tier"
    ) == collect_sorted_rows(triage_df, "network", "scan_id", "tier")
    assert collect_sorted_rows(
        scans.score_scans(spark, tables, model=str(tmp_path))
    ) == collect_sorted_rows(calibrated_df)
