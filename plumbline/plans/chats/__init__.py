"""Support contact analysis: timestamp repair, customer features and churn prediction."""

from plumbline.plans.chats.churn import (
    churn_boosted_model,
    churn_outreach_job,
    churn_sequence_model,
    score_customers,
)
from plumbline.plans.chats.contacts import (
    chat_customer_features,
    chat_feature_correlations,
    chat_feature_histograms,
    chat_last_sequences,
    chat_preview_rows,
    chat_repair_timestamps,
    chat_unparsed_times,
)

__all__ = [
    "chat_customer_features",
    "chat_feature_correlations",
    "chat_feature_histograms",
    "chat_last_sequences",
    "chat_preview_rows",
    "chat_repair_timestamps",
    "chat_unparsed_times",
    "churn_boosted_model",
    "churn_outreach_job",
    "churn_sequence_model",
    "score_customers",
]
