"""Chest scans: scoring, transfer learning and triage."""

from plumbline.plans.scans.adaptation import scan_fine_tune_comparison
from plumbline.plans.scans.calibration import scan_calibration_job, score_scans
from plumbline.plans.scans.screening import scan_screening_job
from plumbline.plans.scans.supplied import (
    scan_balanced_resample,
    scan_batch_score,
    scan_classification_report,
    scan_confusion_matrix,
    scan_hidden_features,
    scan_recall_by_site,
    scan_saliency_maps,
    scan_subgroup_crosstab,
    scan_triage_miss_risk,
    scan_triage_report,
)

__all__ = [
    "scan_balanced_resample",
    "scan_batch_score",
    "scan_calibration_job",
    "scan_classification_report",
    "scan_confusion_matrix",
    "scan_fine_tune_comparison",
    "scan_hidden_features",
    "scan_recall_by_site",
    "scan_saliency_maps",
    "scan_screening_job",
    "scan_subgroup_crosstab",
    "scan_triage_miss_risk",
    "scan_triage_report",
    "score_scans",
]
