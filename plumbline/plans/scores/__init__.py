"""Logged risk scores: evaluation, costs and thresholds."""

from plumbline.plans.scores.queries import (
    score_cost_vs_f1,
    score_fleet_cost_curve,
    score_model_leaderboard,
    score_optimal_threshold,
    score_review_workload,
    score_risk_list,
    score_risk_summary,
    score_roc_pr_curves,
    score_threshold_metrics,
)

__all__ = [
    "score_cost_vs_f1",
    "score_fleet_cost_curve",
    "score_model_leaderboard",
    "score_optimal_threshold",
    "score_review_workload",
    "score_risk_list",
    "score_risk_summary",
    "score_roc_pr_curves",
    "score_threshold_metrics",
]
