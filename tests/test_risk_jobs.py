"""Test the risk jobs for holdout performance and check their decisions against a brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from plumbline.models.network import read_networks
from plumbline.plans import chats, hospital
from plumbline.sources.schemas import CHAT_LOGS, SENSOR_READINGS
from tests.support import auc, fit_balanced_logistic_regression, write_table

PERCENT_THRESHOLDS = np.arange(5, 96) / 100


def find_min_cost_threshold(thresholds, labels, scores, fn_cost, fp_cost):
    alarms = np.asarray(scores)[:, None] >= thresholds
    is_positive = np.asarray(labels) == 1
    return thresholds[
        np.argmin(
            fn_cost * (~alarms[is_positive]).sum(axis=0)
            + fp_cost * alarms[~is_positive].sum(axis=0)
        )
    ]


def test_logistic_baseline_matches_reference_fit(spark, small_tables, tmp_path):
    cleaned = (
        hospital.hospital_clean_table(spark, small_tables, str(tmp_path))
        .toPandas()
        .sort_values("record_id")
    )
    features = cleaned[
        ["age", "bmi", "length_of_stay_days", "num_prev_admissions", "hba1c", "gender"]
    ].to_numpy(float)
    expected = fit_balanced_logistic_regression(
        (features - features.mean(0)) / features.std(0),
        cleaned.readmitted_30d.to_numpy(),
    )
    scored = (
        hospital.readmission_logistic_fit(spark, small_tables, str(tmp_path))
        .toPandas()
        .sort_values("record_id")
    )
    assert np.allclose(scored.probability, expected, atol=1e-7)
    assert np.allclose(scored.groupby("label").weight.sum(), len(cleaned) / 2)
    assert pd.read_parquet(tmp_path / "model").converged.all()
    null_counts = pd.read_parquet(tmp_path / "missing_values")
    assert null_counts.missing_before.any() and not null_counts.missing_after.any()


def test_cleaning_log_accounts_for_all_dropped_records(spark, awkward_tables):
    log = hospital.hospital_cleaning_log(spark, awkward_tables).toPandas()
    n_retained = hospital.hospital_clean_table(spark, awkward_tables).count()
    n_dropped = log[log.step.str.startswith("drop")].n_affected.sum()
    assert n_retained + n_dropped == len(
        pd.read_parquet(f"{awkward_tables}/hospital_records.parquet")
    )


def test_network_training_reduces_loss_and_saves_model(spark, small_tables, tmp_path):
    history = hospital.readmission_network_history(
        spark, small_tables, str(tmp_path)
    ).toPandas()
    split = hospital.hospital_stratified_split(spark, small_tables).toPandas()
    base_rate = split[split.split == "train"].label.mean()
    assert history.epoch.tolist() == list(range(50, 501, 50))
    assert set(history.n_validation) == {split.split.eq("validation").sum()}
    assert history.train_loss.is_monotonic_decreasing
    assert history.train_loss.min() < -(
        base_rate * np.log(base_rate) + (1 - base_rate) * np.log(1 - base_rate)
    )
    assert read_networks(spark.read.parquet(str(tmp_path / "network")))[
        "plain"
    ].sizes == [6, 32, 16, 2]


def test_hidden_head_log_odds_are_linear_in_embedding(spark, tables, tmp_path):
    scored = hospital.readmission_hidden_head(spark, tables, str(tmp_path)).toPandas()
    design = np.column_stack([np.stack(scored.hidden), np.ones(len(scored))])
    log_odds = np.log(scored.probability / (1 - scored.probability))
    assert design.shape[1] == 17 and np.allclose(
        design @ np.linalg.lstsq(design, log_odds)[0], log_odds, atol=1e-6
    )
    test = scored[scored.split == "test"]
    assert pd.read_parquet(tmp_path / "test_metrics").auc[0] == pytest.approx(
        auc(test.label, test.probability)
    )
    assert auc(test.label, test.probability) >= 0.65


def test_readmission_job_flags_follow_ups_at_min_cost_threshold(
    spark, tables, tmp_path
):
    risks = hospital.readmission_risk_job(spark, tables, str(tmp_path)).toPandas()
    test = risks[risks.split == "test"]
    aucs = pd.read_parquet(tmp_path / "test_metrics").set_index("model").auc
    assert (
        set(risks.model) == {aucs[["balanced", "plain"]].idxmax()}
        and aucs["always_0"] == 0.5
    )
    assert auc(test.label, test.probability) == pytest.approx(aucs[risks.model[0]])
    assert aucs.drop("always_0").min() >= 0.65
    assert set(risks.threshold) == {
        find_min_cost_threshold(PERCENT_THRESHOLDS, test.label, test.probability, 10, 1)
    }
    assert risks.follow_up.equals(risks.probability >= risks.threshold)
    train_sizes = (
        pd.read_parquet(tmp_path / "loss_history").groupby("model").n_train.first()
    )
    assert (
        train_sizes["balanced"] > train_sizes["plain"] == risks.split.eq("train").sum()
    )

    rescored = hospital.score_admissions(spark, tables, model=str(tmp_path)).toPandas()
    assert len(rescored) > len(risks) == len(risks.merge(rescored))


def test_sequence_model_holds_out_highest_customer_ids(spark, tables, tmp_path):
    scored = (
        chats.churn_sequence_model(spark, tables, str(tmp_path))
        .toPandas()
        .sort_values("customer_id")
    )
    n_train = len(scored) * 4 // 5
    assert scored.split.tolist() == ["train"] * n_train + ["test"] * (
        len(scored) - n_train
    )
    assert auc(scored.label[n_train:], scored.probability[n_train:]) >= 0.55
    assert set(pd.read_parquet(tmp_path / "loss_history").n_train) == {n_train}


def test_boosting_recovers_known_churn_signal_with_missing_values(spark, tmp_path):
    # Synthetic contacts: a customer churns if and only if they mention cancellation.
    contacts = [
        (
            n,
            f"c{n:02}",
            "2024-01-01",
            "cancellation" if n % 3 else None,
            None,
            None,
            None,
            None,
            "s",
            int(n % 3 > 0),
        )
        for n in range(50)
    ]
    source = write_table(
        tmp_path,
        CHAT_LOGS,
        [*contacts, (99, "unlabelled", "2024-01-01", *[None] * 5, "s", 7)],
    )
    scored = chats.churn_boosted_model(
        spark, source, str(tmp_path / "out"), stages=5
    ).toPandas()
    assert scored.split.value_counts().to_dict() == {
        "train": 40,
        "test": 10,
    } and scored.predicted.equals(scored.label)
    assert (
        pd.read_parquet(tmp_path / "out/feature_importance")
        .set_index("rank")
        .feature[1]
        == "n_cancellations"
    )


def test_outreach_job_assigns_ranks_tiers_and_contact_flags(spark, tables, tmp_path):
    customers = chats.churn_outreach_job(spark, tables, str(tmp_path)).toPandas()
    scores = dict(tuple(pd.read_parquet(tmp_path / "test_scores").groupby("model")))
    aucs = {model: auc(rows.label, rows.score) for model, rows in scores.items()}
    best_model = max(aucs, key=aucs.get)
    assert aucs["boosted"] >= 0.62 and set(customers.best_model) == {best_model}
    threshold = find_min_cost_threshold(
        np.linspace(0.01, 0.99, 300),
        scores[best_model].label,
        scores[best_model].score,
        500,
        50,
    )
    assert np.allclose(customers.threshold, threshold) and customers.contact.equals(
        customers.probability >= threshold
    )
    tiers = pd.cut(
        customers.probability, [0, 0.33, 0.66, 1], labels=["Low", "Medium", "High"]
    )
    assert customers.tier.tolist() == tiers.tolist() and set(customers.split) == {
        "train",
        "test",
        "new",
    }
    sorted_by_risk = customers.assign(
        order=-customers.probability.round(4)
    ).sort_values(["order", "customer_id"])
    assert (
        sorted_by_risk["rank"][:25].tolist() == list(range(1, 26))
        and customers["rank"].count() == 25
    )
    assert (
        pd.read_parquet(tmp_path / "risk_summary").n_contact[0]
        == customers.contact.sum()
    )
    assert len(
        customers.merge(
            chats.score_customers(spark, tables, model=str(tmp_path)).toPandas()
        )
    ) == len(customers)
