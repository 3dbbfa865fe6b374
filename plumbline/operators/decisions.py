"""Decisions from model scores: misclassification costs, threshold selection and contact prioritization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.categories import tier
from plumbline.functions.columns import ColumnLike, as_column, constant_array, quoted
from plumbline.functions.numbers import divide_and_round, to_wide_decimal
from plumbline.operators.distributions import compute_percentiles
from plumbline.operators.evaluation import DEFAULT_THRESHOLD, to_outcome_counts
from plumbline.operators.features import feature_array
from plumbline.operators.groups import (
    join_groups,
    union_tables,
    get_top_n_per_group,
    fill_missing_counts,
)
from plumbline.operators.ordering import with_running_sums
from plumbline.operators.series import UNBOUNDED_FRAME, build_over_clause
from plumbline.runtime import materialize


@dataclass(frozen=True)
class MisclassificationCosts:
    """Unit costs of a false negative (``miss``) and a false positive (``false_alarm``)."""

    miss: int
    false_alarm: int

    def of(
        self, false_negatives: ColumnLike = "fn", false_positives: ColumnLike = "fp"
    ) -> Column:
        """Return the total cost of the given error counts."""
        return (
            as_column(false_negatives) * self.miss
            + as_column(false_positives) * self.false_alarm
        )


@dataclass(frozen=True)
class ThresholdGrid:
    """A grid of ``steps`` evenly spaced thresholds, as exact fractions: ``(start + stride * step) / scale``."""

    start: int
    stride: int
    scale: int
    steps: int

    def threshold(self, step_sql: str) -> str:
        """Return the SQL expression for the threshold at a grid step."""
        return f"({self.start} + {self.stride} * ({step_sql})) / {self.scale}"

    @property
    def step_reached(self) -> str:
        """SQL expression for the highest step whose threshold is at most ``score``, or -1 if there is none."""
        unclamped_step = (
            f"int(rint((score * {self.scale} - {self.start}) / {self.stride}))"
        )
        nearest_step = f"least({self.steps - 1}, greatest(0, {unclamped_step}))"
        return f"{nearest_step} - int(score < {self.threshold(nearest_step)})"


FAILURE_COSTS = MisclassificationCosts(miss=10_000, false_alarm=500)
READMISSION_COSTS = MisclassificationCosts(miss=10, false_alarm=1)
CHURN_COSTS = MisclassificationCosts(miss=500, false_alarm=50)

# 0.05, 0.06, ..., 0.95
PERCENT_GRID = ThresholdGrid(start=5, stride=1, scale=100, steps=91)
# 300 points from 0.01 to 0.99
FINE_GRID = ThresholdGrid(start=299, stride=98, scale=29_900, steps=300)

# Each machine in the fleet reports one reading per hour.
FLEET_SIZE, READINGS_PER_DAY = 100_000, 24

RISK_EDGES = (0.0, 0.33, 0.66, 1.0)
RISK_TIERS = ("Low", "Medium", "High")
RISK_LIST_LENGTH = 25

RULE_PERCENTILES = range(50, 100, 2)
# Values within floating-point error of a rule's threshold still trigger the alarm.
RULE_TOLERANCE = 1e-9


def sweep_thresholds(
    scored_df: DataFrame, keys: Sequence[str], grid: ThresholdGrid
) -> DataFrame:
    """Compute confusion counts at every grid threshold, plus error counts at the default threshold.

    Each score is bucketed by the highest threshold it meets, so the table is scanned once
    and only one row per group and threshold is shuffled.
    """
    return _sweep_outcomes(to_outcome_counts(scored_df, keys), keys, grid)


def _sweep_outcomes(
    outcomes_df: DataFrame, keys: Sequence[str], grid: ThresholdGrid
) -> DataFrame:
    bucket_counts = outcomes_df.groupBy(
        *keys, F.expr(f"{grid.step_reached} AS step")
    ).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.expr(f"sum(IF(score >= {DEFAULT_THRESHOLD}D, 0, positives)) AS default_fn"),
        F.expr(f"sum(IF(score >= {DEFAULT_THRESHOLD}D, negatives, 0)) AS default_fp"),
    )
    preceding_window = build_over_clause(
        keys, "step", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    full_window = build_over_clause(keys, "step", UNBOUNDED_FRAME)
    return (
        fill_missing_counts(bucket_counts, keys, {"step": range(-1, grid.steps)})
        .selectExpr(
            *map(quoted, keys),
            "step",
            f"{grid.threshold('step')} AS threshold",
            f"sum(positives) {full_window} - sum(positives) {preceding_window} AS tp",
            f"sum(negatives) {full_window} - sum(negatives) {preceding_window} AS fp",
            f"sum(positives) {preceding_window} AS fn",
            f"sum(negatives) {preceding_window} AS tn",
            f"sum(default_fn) {full_window} AS default_fn",
            f"sum(default_fp) {full_window} AS default_fp",
        )
        .filter("step >= 0")
    )


def compute_cost_curve(
    scored_df: DataFrame,
    keys: Sequence[str],
    costs: MisclassificationCosts,
    grid: ThresholdGrid,
) -> DataFrame:
    """Compute each threshold's cost and saving versus 0.5. ``is_best`` marks the lowest minimum-cost threshold."""
    return _with_costs(sweep_thresholds(scored_df, keys, grid), keys, costs)


def compute_preset_cost_curves(
    scored_df: DataFrame,
    keys: Sequence[str],
    presets: Mapping[str, tuple[MisclassificationCosts, ThresholdGrid]],
) -> DataFrame:
    """Return :func:`compute_cost_curve` for each ``preset`` in one scan, pre-aggregating scores by threshold bucket."""
    bucket_exprs = [
        *(grid.step_reached for _, grid in presets.values()),
        f"score >= {DEFAULT_THRESHOLD}D",
    ]
    sum_exprs = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    bucket_counts = (
        to_outcome_counts(scored_df, keys)
        .groupBy(*keys, *map(F.expr, bucket_exprs))
        .agg(F.min("score").alias("score"), *sum_exprs)
    )
    outcomes_df = materialize(
        bucket_counts.select(*keys, "score", "positives", "negatives")
    )
    curves = {
        name: _with_costs(_sweep_outcomes(outcomes_df, keys, grid), keys, costs)
        for name, (costs, grid) in presets.items()
    }
    return union_tables("preset", curves)


def _with_costs(
    sweep_df: DataFrame, keys: Sequence[str], costs: MisclassificationCosts
) -> DataFrame:
    cost_window = Window.partitionBy(*keys).orderBy("cost", "step")
    return sweep_df.withColumns(
        {"cost": costs.of(), "_default": costs.of("default_fn", "default_fp")}
    ).select(
        *keys,
        *("step", "threshold", "fn", "fp", "cost"),
        F.expr("_default - cost AS saving"),
        F.expr("100D * (_default - cost) / greatest(_default, 1) AS saving_pct"),
        (F.row_number().over(cost_window) == 1).alias("is_best"),
    )


def get_min_cost_threshold(cost_curve: DataFrame) -> float:
    """Return the best threshold from one model's :func:`compute_cost_curve` output, or 0.5 if it is empty."""
    best_row = cost_curve.filter("is_best").select("threshold").first()
    return best_row.threshold if best_row else DEFAULT_THRESHOLD


def scale_to_fleet_day(
    amount: ColumnLike, num_readings: ColumnLike, fleet_size: int
) -> Column:
    """Extrapolate an amount observed over ``num_readings`` to a fleet-wide daily total, rounded to a whole number."""
    return divide_and_round(
        to_wide_decimal(amount) * (fleet_size * READINGS_PER_DAY), num_readings
    )


def compute_fleet_cost_curve(
    scored_df: DataFrame,
    keys: Sequence[str],
    costs: MisclassificationCosts = FAILURE_COSTS,
    fleet_size: int = FLEET_SIZE,
) -> DataFrame:
    """Estimate fleet-wide daily false negatives, false positives and cost at each percent threshold."""
    return (
        sweep_thresholds(scored_df, keys, PERCENT_GRID)
        .selectExpr(
            "*",
            "tp + fp + fn + tn AS n",
            "2 * tp AS f1_top",
            "2 * tp + fp + fn AS f1_bottom",
        )
        .select(
            *keys,
            (F.col("step") + PERCENT_GRID.start).alias("threshold_pct"),
            scale_to_fleet_day("fn", "n", fleet_size).alias("daily_fn"),
            scale_to_fleet_day("fp", "n", fleet_size).alias("daily_fp"),
            scale_to_fleet_day(costs.of(), "n", fleet_size).alias("daily_cost"),
            F.zeroifnull(divide_and_round("f1_top", "f1_bottom", 4)).alias("f1"),
        )
    )


def compare_cost_and_f1_thresholds(
    fleet_curve: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a fleet curve's minimum-cost and maximum-F1 thresholds, and the extra cost of optimizing for F1."""
    point_sql = "struct(threshold_pct, daily_cost, f1)"
    best_points = fleet_curve.groupBy(*keys).agg(
        F.expr(f"min_by({point_sql}, struct(daily_cost, threshold_pct)) AS cheapest"),
        F.expr(f"min_by({point_sql}, struct(-f1, threshold_pct)) AS sharpest"),
    )
    return best_points.selectExpr(
        *map(quoted, keys),
        "cheapest.threshold_pct AS cheapest_pct",
        "cheapest.daily_cost AS cheapest_cost",
        "cheapest.f1 AS cheapest_f1",
        "sharpest.threshold_pct AS best_f1_pct",
        "sharpest.daily_cost AS best_f1_cost",
        "sharpest.f1 AS best_f1",
        "sharpest.daily_cost - cheapest.daily_cost AS daily_gap",
        "365 * (sharpest.daily_cost - cheapest.daily_cost) AS yearly_gap",
    )


def find_best_single_feature_rules(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    costs: MisclassificationCosts = FAILURE_COSTS,
    percentiles: Sequence[int] = RULE_PERCENTILES,
) -> DataFrame:
    """Find each feature's minimum-cost rule ``feature >= threshold``, searching over its exact percentiles.

    Ties go to the lowest percentile, and for ``is_best`` to the first feature listed.
    """
    counts = (
        df.select(
            label_col,
            F.posexplode(feature_array(feature_cols)).alias("feature_no", "value"),
        )
        .filter("value IS NOT NULL")
        .groupBy("feature_no", "value")
        .agg(F.count("*").alias("n"), F.sum(label_col).alias("positives"))
    )
    cumulative_counts = with_running_sums(
        counts, ["feature_no"], ["value"], {"upto": "n"}
    )
    percentile_thresholds = F.broadcast(
        compute_percentiles(
            cumulative_counts, ["feature_no"], percentiles
        ).withColumnRenamed("value", "threshold")
    )
    alarm_condition = f"value >= threshold - {RULE_TOLERANCE}"
    candidate_rules = (
        join_groups(cumulative_counts, percentile_thresholds, ["feature_no"])
        .groupBy("feature_no", "percentile", "threshold")
        .agg(
            F.expr(f"sum(IF({alarm_condition}, positives, 0)) AS tp"),
            F.expr(f"sum(IF({alarm_condition}, n - positives, 0)) AS fp"),
            F.expr(f"sum(IF({alarm_condition}, 0, positives)) AS fn"),
            F.expr(f"sum(IF({alarm_condition}, 0, n - positives)) AS tn"),
        )
        .withColumn("cost", costs.of())
    )
    return get_top_n_per_group(
        candidate_rules, ["feature_no"], ["cost", "percentile"], 1
    ).select(
        F.get(constant_array(feature_cols, "string"), "feature_no").alias("feature"),
        *("percentile", "threshold", "tp", "fp", "fn", "tn", "cost"),
        F.expr("row_number() OVER (ORDER BY cost, feature_no) = 1 AS is_best"),
    )


def assign_risk_tier(score: ColumnLike) -> Column:
    """Bucket a score into 'Low', 'Medium' or 'High'. A score of exactly 0 has no tier."""
    return tier(score, RISK_EDGES, RISK_TIERS)


def with_thresholds(
    scored_df: DataFrame, thresholds_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each group's ``threshold`` (default 0.5) and add a ``contact`` flag for scores at or above it."""
    joined_df = join_groups(scored_df, thresholds_df, keys, "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return joined_df.withColumn("contact", F.expr("score >= threshold"))


def build_risk_list(
    scored_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    top_n: int = RISK_LIST_LENGTH,
) -> DataFrame:
    """Return the ``top_n`` cases per group by ``probability`` (the score rounded to 4 decimals), with risk tiers."""
    rounded_df = scored_df.withColumn("probability", F.bround("score", 4))
    return get_top_n_per_group(
        rounded_df, keys, [F.desc("probability"), id_col], top_n
    ).withColumn("tier", assign_risk_tier("score"))


def risk_summary(
    decisions_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Count each group's cases flagged for ``contact`` and its :func:`build_risk_list` entries per tier."""
    contact_counts = decisions_df.groupBy(*keys, "threshold").agg(
        F.count("*").alias("n_scored"),
        F.count_if("contact").alias("n_contact"),
        F.expr("count_if(contact) / count(*) AS contact_share"),
    )
    tier_counts = (
        F.count_if(F.col("tier") == name).alias(f"top_{name.lower()}")
        for name in RISK_TIERS
    )
    return join_groups(
        contact_counts,
        build_risk_list(decisions_df, keys, id_col).groupBy(*keys).agg(*tier_counts),
        keys,
    )


def estimate_review_workload(
    metrics_df: DataFrame,
    keys: Sequence[str],
    *,
    posts_per_day: int = 100_000,
    harmful_percent: int = 20,
    minutes_per_review: int = 2,
    shift_hours: int = 8,
) -> DataFrame:
    """Estimate daily flagged posts, missed posts and moderation staffing from ``compute_threshold_metrics`` output.

    ``flagged`` is ``harmful * recall / (precision + 1e-9)`` rounded down, in integer arithmetic.
    """
    harmful_sql = f"CAST({posts_per_day * harmful_percent // 100} AS decimal(38, 0))"
    billion_sql = f"CAST({10**9} AS decimal(38, 0))"
    flagged_sql = f"({harmful_sql} * tp * (tp + fp) * {billion_sql}) div ((tp + fn) * (tp * {billion_sql} + tp + fp))"
    estimates_df = metrics_df.selectExpr(
        *map(quoted, keys),
        "precision",
        "recall",
        f"IF(tp = 0, 0, {flagged_sql}) AS flagged",
        f"IF(tp = 0, 0, ({harmful_sql} * tp) div (tp + fn)) AS caught",
    )
    return estimates_df.selectExpr(
        "*",
        f"bigint({harmful_sql}) - caught AS missed",
        "flagged - caught AS false_alarms",
        f"flagged * {minutes_per_review} / 60 AS review_hours",
        f"greatest(1, (flagged * {minutes_per_review}) div {60 * shift_hours}) AS reviewers",
    )


def decide_deployment(
    mape: ColumnLike, deploy_below: float = 2.0, supplement_below: float = 5.0
) -> Column:
    """Classify a forecast as 'deploy', 'supplementary' or 'reject' by its mean absolute percentage error."""
    mape = as_column(mape)
    return (
        F.when(mape < deploy_below, "deploy")
        .when(mape < supplement_below, "supplementary")
        .otherwise("reject")
    )
