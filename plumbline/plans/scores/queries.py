"""Evaluate logged risk scores against observed outcomes and apply decision thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.categories import is_valid_label, fill_null_with_unknown
from plumbline.operators import decisions, evaluation
from plumbline.operators.decisions import (
    CHURN_COSTS,
    FAILURE_COSTS,
    FINE_GRID,
    PERCENT_GRID,
    READMISSION_COSTS,
)
from plumbline.runtime import broadcast_if_small
from plumbline.sources.schemas import SCORED_CASES
from plumbline.sources.tables import read_table

MODEL = ["model_name"]
THRESHOLD_PRESETS = {
    "readmission": (READMISSION_COSTS, PERCENT_GRID),
    "churn": (CHURN_COSTS, FINE_GRID),
}


def score_threshold_metrics(
    spark: SparkSession, source: str, *, threshold: float = 0.5
) -> DataFrame:
    """Compute confusion counts, classification metrics and costs for each model and an always-negative baseline."""
    cases_with_baseline = evaluation.with_always_negative_baseline(
        _read_labelled_cases(spark, source)
    )
    return evaluation.compute_threshold_metrics(
        cases_with_baseline, [*MODEL, "predictor"], threshold
    ).withColumns(
        {
            "cost_failure": FAILURE_COSTS.of(),
            "cost_readmission": READMISSION_COSTS.of(),
            "cost_churn": CHURN_COSTS.of(),
        }
    )


def score_roc_pr_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return evaluation.compute_roc_pr_curves(
        evaluation.compute_operating_points(_read_labelled_cases(spark, source), MODEL),
        MODEL,
    )


def score_model_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank models by exact ROC AUC and report their average precision."""
    metrics = evaluation.evaluate_scores(_read_labelled_cases(spark, source), MODEL)
    summary = metrics.select(*MODEL, "n", "n_positive", "auc", "average_precision")
    return evaluation.rank_models(
        summary, [], F.bround("auc", 9).desc_nulls_last(), *MODEL
    )


def score_optimal_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's cost at every threshold for the readmission and churn cost presets."""
    cost_curves = decisions.compute_preset_cost_curves(
        _read_labelled_cases(spark, source), MODEL, THRESHOLD_PRESETS
    )
    return cost_curves.select(*MODEL, *cost_curves.drop(*MODEL).columns)


def score_fleet_cost_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each model's daily missed failures, false alarms and cost for 100,000 sensors reporting hourly."""
    return decisions.compute_fleet_cost_curve(
        _read_labelled_cases(spark, source), MODEL
    )


def score_cost_vs_f1(spark: SparkSession, source: str) -> DataFrame:
    """Compare the fleet cost at the best-F1 threshold and at the minimum-cost threshold."""
    return decisions.compare_cost_and_f1_thresholds(
        score_fleet_cost_curve(spark, source), MODEL
    )


def score_risk_list(
    spark: SparkSession, source: str, *, length: int = decisions.RISK_LIST_LENGTH
) -> DataFrame:
    """List each model's highest-risk cases with their tier and contact flag at the minimum-cost threshold."""
    cases = _read_scored_cases(spark, source)
    top_risk_df = decisions.build_risk_list(cases, MODEL, "case_id", length)
    decisions_df = decisions.with_thresholds(
        top_risk_df, _compute_contact_thresholds(cases), MODEL
    )
    return decisions_df.select(
        *MODEL, "rank", "case_id", "probability", "tier", "contact"
    )


def score_risk_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the number of cases flagged for contact and the tiers of the highest-risk cases, per model."""
    cases = _read_scored_cases(spark, source)
    decisions_df = decisions.with_thresholds(
        cases, broadcast_if_small(_compute_contact_thresholds(cases)), MODEL
    )
    return decisions.risk_summary(decisions_df, MODEL, "case_id")


def score_review_workload(
    spark: SparkSession, source: str, *, posts_per_day: int = 100_000
) -> DataFrame:
    """Estimate the daily human review workload per model and segment."""
    keys = [*MODEL, "segment"]
    cases = _read_labelled_cases(spark, source).withColumn(
        "segment", fill_null_with_unknown("segment")
    )
    return decisions.estimate_review_workload(
        evaluation.compute_threshold_metrics(cases, keys),
        keys,
        posts_per_day=posts_per_day,
    )


def _read_scored_cases(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, SCORED_CASES).filter("score BETWEEN 0 AND 1")


def _read_labelled_cases(spark: SparkSession, source: str) -> DataFrame:
    return _read_scored_cases(spark, source).filter(is_valid_label("label"))


def _compute_contact_thresholds(cases: DataFrame) -> DataFrame:
    cost_curve = decisions.compute_cost_curve(
        cases.filter(is_valid_label("label")), MODEL, *THRESHOLD_PRESETS["churn"]
    )
    return cost_curve.filter("is_best").select(*MODEL, "threshold")
