"""Test single-feature alarm rules against a brute-force threshold search."""

from __future__ import annotations

import numpy as np

from plumbline.operators import decisions
from plumbline.runtime import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows


def test_selects_min_cost_rule_per_feature(spark, many_slices):
    rng = np.random.default_rng(0)
    labels = rng.random(600) < 0.05
    features = {
        "fine": rng.normal(2 * labels),
        "tied": rng.normal(labels).round(),
        "flat": np.full(600, 0.1),
    }
    features["tied"] += rng.choice([0, 1e-12, 2e-9], 600)

    def evaluate_rule(feature, percentile):
        threshold = float(np.percentile(features[feature], percentile))
        alarms = features[feature] >= threshold - decisions.RULE_TOLERANCE
        tp, fp, fn, tn = (
            int((predicted & actual).sum())
            for predicted in (alarms, ~alarms)
            for actual in (labels, ~labels)
        )
        return feature, percentile, threshold, tp, fp, fn, tn, 10_000 * fn + 500 * fp

    rows = zip(labels.astype(int), *features.values())
    df = create_local_df(
        spark, rows, "label int, fine double, tied double, flat double"
    )
    result_df = decisions.find_best_single_feature_rules(
        df, list(features), "label"
    ).drop("is_best")
    candidates = [
        [
            evaluate_rule(feature, percentile)
            for percentile in decisions.RULE_PERCENTILES
        ]
        for feature in features
    ]
    assert_same_rows(
        collect_sorted_rows(result_df),
        [min(rules, key=lambda rule: rule[-1]) for rules in candidates],
    )
