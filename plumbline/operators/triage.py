"""Routing predictions to automatic processing, manual review or a rescan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numbers import divide_or_zero
from plumbline.operators.groups import fill_missing_counts

TIERS = ("auto", "review", "rescan")


@dataclass(frozen=True)
class TriagePolicy:
    """Confidence thresholds for the tiers, and the classes that always require manual review."""

    always_review: Sequence[str] = ()
    auto_from: float = 0.85
    review_from: float = 0.5


def triage(predictions: DataFrame, policy: TriagePolicy) -> DataFrame:
    """Assign a ``tier`` from ``predicted`` and ``confidence``, setting ``overridden`` if mandatory review changed it.

    Rows without a prediction are routed to 'rescan'.
    """
    confidence = F.col("confidence")
    confidence_tier = (
        F.when(confidence >= policy.auto_from, "auto")
        .when(confidence >= policy.review_from, "review")
        .otherwise("rescan")
    )
    tier = F.when(F.col("predicted").isin(*policy.always_review), "review").otherwise(
        confidence_tier
    )
    return predictions.withColumns(
        {"tier": tier, "overridden": tier != confidence_tier}
    )


def miss_risk(
    triaged: DataFrame,
    keys: Sequence[str],
    healthy_label: str,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute each tier's size and false negatives (diseased cases predicted healthy) from labelled rows."""
    is_diseased = F.col("label") != healthy_label
    counts = triaged.groupBy(*keys, "tier").agg(
        F.count("*").alias("n_scans"),
        F.count_if(is_diseased).alias("n_diseased"),
        F.count_if(is_diseased & (F.col("predicted") == healthy_label)).alias(
            "n_missed"
        ),
    )
    return fill_missing_counts(counts, keys, {"tier": TIERS}, groups).select(
        *keys,
        "tier",
        "n_scans",
        divide_or_zero(
            "n_scans", F.sum("n_scans").over(Window.partitionBy(*keys))
        ).alias("share"),
        "n_diseased",
        "n_missed",
        divide_or_zero("n_missed", "n_diseased").alias("miss_rate"),
    )
