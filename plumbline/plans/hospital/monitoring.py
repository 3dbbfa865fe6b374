"""Backtest quarterly refits of the readmission model to find quarters with a high false negative rate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.arrays import dot
from plumbline.functions.numbers import divide_or_zero
from plumbline.models.classes import ClassCounts
from plumbline.models.linear import fit_logistic
from plumbline.operators.cleaning import clean_table
from plumbline.operators.decisions import (
    PERCENT_GRID,
    READMISSION_COSTS,
    MisclassificationCosts,
    get_min_cost_threshold,
    compute_cost_curve,
)
from plumbline.operators.features import feature_array
from plumbline.operators.scaling import Standardizer
from plumbline.plans.hospital.records import (
    IDENTIFIERS,
    LABEL,
    get_feature_names,
    build_cleaning_rules,
)
from plumbline.runtime import materialize, run_concurrently, create_local_df
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import HOSPITAL_RECORDS
from plumbline.sources.tables import read_with_extra_numeric_columns

MAX_MISS_RATE = 0.1
MODELS_SCHEMA = (
    "quarter date, features array<string>, means array<double>, deviations array<double>,"
    " coefficients array<double>, intercept double, converged boolean, threshold double"
)


@dataclass(frozen=True)
class Quarter:
    """A calendar quarter with admissions, and the class counts of all earlier admissions."""

    start: date
    n_records: int
    earlier: ClassCounts


def readmission_monitoring_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    exclude: Sequence[str] = IDENTIFIERS,
    miss_cost: int = READMISSION_COSTS.miss,
    false_alarm_cost: int = READMISSION_COSTS.false_alarm,
) -> DataFrame:
    """Score each quarter's records with a logistic model and threshold fitted on all earlier quarters.

    Uses all numeric features not in ``exclude``. A quarter is flagged ``retrain`` if over 10% of its
    readmissions were not flagged for follow-up. Quarters whose training data is missing a class are not scored.

    Writes ``quarters``, ``unscored_quarters`` and the returned ``risks``.
    """
    records = read_with_extra_numeric_columns(spark, source, HOSPITAL_RECORDS)
    return monitor_quarters(
        records,
        Outputs(spark, output),
        exclude,
        MisclassificationCosts(miss_cost, false_alarm_cost),
    )


def monitor_quarters(
    records: DataFrame,
    outputs: Outputs,
    exclude: Sequence[str] = IDENTIFIERS,
    costs: MisclassificationCosts = READMISSION_COSTS,
) -> DataFrame:
    """Run the :func:`readmission_monitoring_job` backtest on raw records, which may have extra numeric columns."""
    spark = outputs.spark
    clean_df = clean_table(records, build_cleaning_rules(records)).rows
    feature_names = get_feature_names(clean_df, exclude)
    admissions = materialize(
        clean_df.withColumns(
            {"quarter": F.trunc("admission_date", "quarter"), "label": F.col(LABEL)}
        )
    )
    quarters = _collect_quarters(admissions)
    scorable = [quarter for quarter in quarters if len(quarter.earlier.rows) == 2]
    model_rows = run_concurrently(
        spark,
        *(
            partial(_refit, admissions, quarter, feature_names, costs)
            for quarter in scorable
        ),
    )
    # There is at most one model per calendar quarter, so the table is small enough to broadcast.
    models = F.broadcast(create_local_df(spark, model_rows, MODELS_SCHEMA))

    scaled = F.expr(
        "transform(values, (value, at) -> (value - means[at]) / deviations[at])"
    )
    probability = 1 / (1 + F.exp(-dot(scaled, "coefficients") - F.col("intercept")))
    scored = (
        admissions.select(
            "record_id",
            "quarter",
            "label",
            feature_array(feature_names).alias("values"),
        )
        .join(models, "quarter")
        .select(
            "record_id",
            "quarter",
            "label",
            probability.alias("probability"),
            "threshold",
        )
        .withColumn("follow_up", F.expr("probability >= threshold"))
    )
    miss_rate = divide_or_zero(
        F.expr("count_if(label = 1 AND NOT follow_up)"), F.sum("label")
    )
    unscored = [
        (quarter.start, quarter.n_records)
        for quarter in quarters
        if quarter not in scorable
    ]
    report = outputs.write(
        quarters=scored.groupBy("quarter")
        .agg(miss_rate.alias("miss_rate"))
        .join(models, "quarter"),
        unscored_quarters=create_local_df(
            spark, unscored, "quarter date, n_records bigint"
        ),
    )["quarters"]
    with_miss_rate = scored.join(
        F.broadcast(report.select("quarter", "miss_rate")), "quarter"
    )
    risks = with_miss_rate.select(
        *scored.columns,
        "miss_rate",
        (F.col("miss_rate") > MAX_MISS_RATE).alias("retrain"),
    )
    return outputs.keep("risks", risks)


def _collect_quarters(admissions: DataFrame) -> list[Quarter]:
    quarters, running_counts = [], Counter()
    for start, count, positives in sorted(
        admissions.groupBy("quarter").agg(F.count("*"), F.sum("label")).collect()
    ):
        quarters.append(
            Quarter(
                start,
                count,
                ClassCounts("label", (0, 1), dict(sorted(running_counts.items()))),
            )
        )
        running_counts += Counter({0: count - positives, 1: positives})
    return quarters


def _refit(
    admissions: DataFrame,
    quarter: Quarter,
    feature_names: list[str],
    costs: MisclassificationCosts,
) -> tuple:
    prior_admissions = admissions.filter(F.col("quarter") < quarter.start)
    scaler = Standardizer.fit(prior_admissions, feature_names)
    train = prior_admissions.select("label", scaler.features().alias("features"))
    model = fit_logistic(train, counts=quarter.earlier)
    cost_curve = compute_cost_curve(
        train.withColumn("score", model.probability("features")),
        [],
        costs,
        PERCENT_GRID,
    )
    model_fields = model.coefficients, model.intercept, model.converged
    return (
        quarter.start,
        feature_names,
        scaler.means,
        scaler.deviations,
        *model_fields,
        get_min_cost_threshold(cost_curve),
    )
