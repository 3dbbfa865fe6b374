"""Hospital admissions: data cleaning and readmission risk prediction."""

from plumbline.plans.hospital.monitoring import readmission_monitoring_job
from plumbline.plans.hospital.readmission import (
    readmission_hidden_head,
    readmission_logistic_fit,
    readmission_network_history,
    readmission_risk_job,
    score_admissions,
)
from plumbline.plans.hospital.records import (
    hospital_audit_report,
    hospital_clean_table,
    hospital_cleaning_log,
    hospital_numeric_summary,
    hospital_oversample_minority,
    hospital_stratified_split,
)

__all__ = [
    "hospital_audit_report",
    "hospital_clean_table",
    "hospital_cleaning_log",
    "hospital_numeric_summary",
    "hospital_oversample_minority",
    "hospital_stratified_split",
    "readmission_hidden_head",
    "readmission_logistic_fit",
    "readmission_monitoring_job",
    "readmission_network_history",
    "readmission_risk_job",
    "score_admissions",
]
