"""30-day readmission risk prediction and patient selection for follow-up."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.models.classes import ClassCounts
from plumbline.models.linear import LinearModel, fit_head, fit_logistic
from plumbline.models.network import Network, read_networks
from plumbline.models.training import (
    SEED,
    TrainingSchedule,
    TrainedNetwork,
    train_network,
)
from plumbline.operators.cleaning import get_logged_fill_values, apply_cleaning_rules
from plumbline.operators.decisions import (
    PERCENT_GRID,
    READMISSION_COSTS,
    MisclassificationCosts,
    get_min_cost_threshold,
    compute_cost_curve,
)
from plumbline.operators.evaluation import select_best_by_auc, evaluate_scores
from plumbline.operators.groups import union_tables
from plumbline.operators.rebalancing import oversample_positives
from plumbline.operators.scaling import Standardizer
from plumbline.plans.hospital.records import (
    IDENTIFIERS,
    LABEL,
    clean_records,
    get_feature_names,
    hospital_audit_report,
    compare_missing_values,
    read_parsed_records,
    build_cleaning_rules,
    split_records,
)
from plumbline.runtime import materialize, run_concurrently
from plumbline.sources.outputs import Outputs

LAYER_SIZES = (32, 16, 2)
SCHEDULE = TrainingSchedule(epochs=500, report_every=50, step_size=0.5)


@dataclass(frozen=True)
class Cohort:
    """Cleaned records with ``split``, ``label`` and ``features`` standardised using training set statistics."""

    rows: DataFrame
    scaler: Standardizer

    @classmethod
    def of(cls, clean_df: DataFrame, exclude: Sequence[str] = IDENTIFIERS) -> Cohort:
        """Split and scale the records. Raises if the training set is missing a class."""
        feature_names = get_feature_names(clean_df, exclude)
        records = split_records(clean_df.withColumn("label", F.col(LABEL)))
        train = records.filter("split = 'train'")
        scaler, _ = run_concurrently(
            clean_df.sparkSession,
            lambda: Standardizer.fit(train, feature_names),
            lambda: ClassCounts.of(train).require_all(),
        )
        scaled = records.select(
            "record_id", "split", "label", scaler.features().alias("features")
        )
        return cls(materialize(scaled), scaler)

    def network(self, *, oversampled: bool = False) -> TrainedNetwork:
        """Train the network, optionally oversampling readmissions in the training set."""
        records, id_columns = self.rows, ["record_id"]
        if oversampled:
            validation = records.filter("split = 'validation'").withColumn(
                "copy_no", F.lit(0)
            )
            records = oversample_positives(
                records.filter("split = 'train'"), "label"
            ).unionByName(validation)
            id_columns.append("copy_no")
        return train_network(
            records,
            id_columns,
            Network.untrained([len(self.scaler.columns), *LAYER_SIZES], SEED),
            SCHEDULE,
        )

    def hidden_head(self, network: Network) -> tuple[DataFrame, LinearModel]:
        """Return the rows with the network's last ``hidden`` layer activations, and a logistic head fitted on them."""
        embeddings = materialize(
            self.rows.withColumn("hidden", network.hidden("features"))
        )
        train = embeddings.filter("split = 'train'").selectExpr(
            "label", "hidden AS features"
        )
        return embeddings, fit_head(train)


def readmission_logistic_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the class-weighted logistic baseline on all cleaned records and score them in-sample.

    Side outputs: ``model``, including its convergence status, and ``scaler``.
    """
    clean_df = clean_records(spark, source).rows
    scaler, counts = run_concurrently(
        spark,
        lambda: Standardizer.fit(clean_df, get_feature_names(clean_df)),
        lambda: ClassCounts.of(clean_df.select(F.col(LABEL).alias("label"))),
    )
    records = clean_df.select(
        "record_id", F.col(LABEL).alias("label"), scaler.features().alias("features")
    )
    model = fit_logistic(records, counts=counts)
    Outputs(spark, output).write(
        model=model.to_frame(spark), scaler=scaler.to_frame(spark)
    )
    probability = model.probability("features").alias("probability")
    return records.select(
        "record_id", "label", counts.weight().alias("weight"), probability
    )


def readmission_network_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the network's training and validation loss history. Side outputs: ``network`` and ``scaler``."""
    cohort = Cohort.of(clean_records(spark, source).rows)
    trained = cohort.network()
    Outputs(spark, output).write(
        network=trained.network.to_frame(spark, "plain"),
        scaler=cohort.scaler.to_frame(spark),
    )
    return trained.history.select(
        "epoch", "n_train", "n_validation", "train_loss", "validation_loss"
    )


def readmission_hidden_head(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Embed each record with the frozen network and score the embedding with a logistic head.

    Side outputs: ``test_metrics`` and ``head``, including its convergence status.
    """
    cohort = Cohort.of(clean_records(spark, source).rows)
    embeddings, head = cohort.hidden_head(cohort.network().network)
    scored = embeddings.select(
        "record_id",
        "split",
        "label",
        "hidden",
        head.probability("hidden").alias("score"),
    )
    metrics = evaluate_scores(scored.filter("split = 'test'"), ["split"])
    Outputs(spark, output).write(test_metrics=metrics, head=head.to_frame(spark))
    return scored.withColumnRenamed("score", "probability")


def readmission_risk_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    exclude: Sequence[str] = IDENTIFIERS,
    miss_cost: int = READMISSION_COSTS.miss,
    false_alarm_cost: int = READMISSION_COSTS.false_alarm,
) -> DataFrame:
    """Predict readmission probabilities from raw records and flag follow-ups at the minimum-cost threshold.

    Selects the 'plain' or the oversampled 'balanced' network by test AUC. ``test_metrics`` compares
    them with a logistic model, a logistic head on the plain network's hidden layer, and an
    always-negative baseline. Uses all numeric features not in ``exclude``.

    Writes ``audit``, ``cleaning_log``, ``missing_values``, ``scaler``, ``networks``,
    ``loss_history``, ``test_metrics``, ``cost_curve`` and the returned ``risks``.
    """
    outputs = Outputs(spark, output)
    cleaned = clean_records(spark, source)
    cohort = Cohort.of(cleaned.rows, exclude)
    plain, balanced, logistic, _ = run_concurrently(
        spark,
        cohort.network,
        lambda: cohort.network(oversampled=True),
        lambda: fit_logistic(cohort.rows.filter("split = 'train'")),
        lambda: outputs.write(
            audit=lambda: hospital_audit_report(spark, source),
            cleaning_log=cleaned.log,
            missing_values=lambda: compare_missing_values(cleaned),
            scaler=cohort.scaler.to_frame(spark),
        ),
    )
    embeddings, head = cohort.hidden_head(plain.network)
    score_columns = {
        "balanced": balanced.network.probabilities("features")[1],
        "plain": plain.network.probabilities("features")[1],
        "logistic": logistic.probability("features"),
        "hidden_head": head.probability("hidden"),
        "always_0": F.lit(0.0),
    }
    scored = materialize(
        embeddings.withColumns(score_columns).drop("features", "hidden")
    )
    test_scores = scored.filter("split = 'test'").unpivot(
        "label", list(score_columns), "model", "score"
    )
    written = outputs.write(
        test_metrics=lambda: evaluate_scores(test_scores, ["model"]),
        cost_curve=compute_cost_curve(
            test_scores,
            ["model"],
            MisclassificationCosts(miss_cost, false_alarm_cost),
            PERCENT_GRID,
        ),
        networks=plain.network.to_frame(spark, "plain").union(
            balanced.network.to_frame(spark, "balanced")
        ),
        loss_history=union_tables(
            "model", {"plain": plain.history, "balanced": balanced.history}
        ),
    )
    best_model = select_best_by_auc(written["test_metrics"], ["balanced", "plain"])
    threshold = get_min_cost_threshold(
        written["cost_curve"].filter(F.col("model") == best_model)
    )
    risks = scored.select(
        *("record_id", "split", "label"),
        F.lit(best_model).alias("model"),
        F.col(best_model).alias("probability"),
        F.lit(threshold).alias("threshold"),
        (F.col(best_model) >= threshold).alias("follow_up"),
    )
    return outputs.keep("risks", risks)


def score_admissions(spark: SparkSession, source: str, *, model: str) -> DataFrame:
    """Score new records, labelled or not, and flag follow-ups. ``model`` is the risk job's output directory."""
    artifacts = Outputs(spark, model)
    selection = artifacts.read("risks").select("model", "threshold").first()
    parsed = read_parsed_records(spark, source).distinct()
    records = apply_cleaning_rules(
        parsed,
        build_cleaning_rules(parsed),
        get_logged_fill_values(artifacts.read("cleaning_log")),
    )
    features = Standardizer.from_frame(artifacts.read("scaler")).features()
    probability = read_networks(artifacts.read("networks"))[
        selection.model
    ].probabilities(features)[1]
    scored = records.select("record_id", probability.alias("probability"))
    return scored.withColumn("follow_up", F.col("probability") >= selection.threshold)
