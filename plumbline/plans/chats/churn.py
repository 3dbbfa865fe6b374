"""Churn prediction from support history and customer selection for outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.models.classes import ClassCounts
from plumbline.models.network import Network
from plumbline.models.training import (
    SEED,
    TrainingSchedule,
    TrainedNetwork,
    train_network,
)
from plumbline.models.trees import BOOSTING_STAGES, TreeEnsemble, fit_boosted_trees
from plumbline.operators import decisions
from plumbline.operators.evaluation import (
    DEFAULT_THRESHOLD,
    select_best_by_auc,
    compute_roc_pr_curves,
    compute_operating_points,
    compute_ranking_metrics,
    evaluate_scores,
)
from plumbline.operators.features import feature_array, get_numeric_columns
from plumbline.operators.groups import union_tables
from plumbline.operators.scaling import compute_element_stats, standardize_elements
from plumbline.operators.splits import ordered_split
from plumbline.plans.chats.contacts import (
    LABEL,
    SEQUENCE_LENGTH,
    chat_unparsed_times,
    build_contact_sequences,
    build_customer_features,
    read_contacts,
)
from plumbline.runtime import materialize, run_concurrently
from plumbline.sources.outputs import Outputs

NON_FEATURE_COLUMNS = ("span_days", LABEL)
SEQUENCE_LAYER_SIZES = (SEQUENCE_LENGTH * 5, 32, 2)
SEQUENCE_SCHEDULE = TrainingSchedule(epochs=60, report_every=10, step_size=0.5)


def churn_boosted_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    stages: int = BOOSTING_STAGES,
) -> DataFrame:
    """Score labelled customers with boosted trees trained on their aggregated features.

    Side outputs: ``feature_importance`` and ``test_metrics``.
    """
    scored, trees = _score_by_trees(read_contacts(spark, source), stages)
    Outputs(spark, output).write(
        feature_importance=trees.importances(spark),
        test_metrics=_compute_test_metrics(scored),
    )
    return _select_predictions(scored)


def churn_sequence_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score labelled customers with a neural network trained on sequences of their last ten contacts.

    Side outputs: ``loss_history`` and ``test_metrics``.
    """
    scored, trained = _score_by_sequence(materialize(read_contacts(spark, source)))
    Outputs(spark, output).write(
        loss_history=trained.history, test_metrics=_compute_test_metrics(scored)
    )
    return _select_predictions(scored)


def churn_outreach_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    miss_cost: int = decisions.CHURN_COSTS.miss,
    false_alarm_cost: int = decisions.CHURN_COSTS.false_alarm,
) -> DataFrame:
    """Compute each customer's churn probability, risk tier and contact flag from raw support logs.

    The minimum-cost threshold comes from the model with the higher test AUC. The probabilities always
    come from the boosted model, because its features can be explained to the outreach team.

    Writes ``unparsed_times``, ``test_scores``, ``test_metrics``, ``curves``, ``cost_curve``,
    ``feature_importance``, ``loss_history``, ``boosted_trees``, ``risk_list``, ``risk_summary``
    and the returned ``customers``.
    """
    outputs = Outputs(spark, output)
    contacts = materialize(read_contacts(spark, source))
    (boosted_scores, trees), (sequence_scores, trained), _ = run_concurrently(
        spark,
        lambda: _score_by_trees(contacts),
        lambda: _score_by_sequence(contacts),
        lambda: outputs.write(unparsed_times=chat_unparsed_times(spark, source)),
    )
    customers, _ = run_concurrently(
        spark,
        lambda: materialize(boosted_scores),
        lambda: trees.save(outputs, "boosted_trees"),
    )
    all_scores = union_tables(
        "model", {"boosted": customers, "sequence": sequence_scores}
    )
    test_scores = outputs.keep("test_scores", all_scores.filter("split = 'test'"))
    points = compute_operating_points(test_scores, ["model"])
    costs = decisions.MisclassificationCosts(miss_cost, false_alarm_cost)
    written = outputs.write(
        test_metrics=compute_ranking_metrics(points, ["model"]),
        curves=compute_roc_pr_curves(points, ["model"]),
        cost_curve=decisions.compute_cost_curve(
            test_scores, ["model"], costs, decisions.FINE_GRID
        ),
        feature_importance=trees.importances(spark),
        loss_history=trained.history,
    )
    best_model = select_best_by_auc(written["test_metrics"], ["boosted", "sequence"])
    threshold = decisions.get_min_cost_threshold(
        written["cost_curve"].filter(F.col("model") == best_model)
    )
    return _write_outreach(outputs, customers, best_model, threshold)


def score_customers(spark: SparkSession, source: str, *, model: str) -> DataFrame:
    """Predict churn risk, tier and contact flag from new logs. ``model`` is the outreach job's output directory."""
    artifacts = Outputs(spark, model)
    customers, feature_names = _build_tree_inputs(read_contacts(spark, source))
    threshold = artifacts.read("customers").select("threshold").first().threshold
    scored = TreeEnsemble.load(artifacts, "boosted_trees", feature_names).score(
        customers
    )
    return scored.select(
        "customer_id",
        F.col("score").alias("probability"),
        (F.col("score") >= threshold).alias("contact"),
        decisions.assign_risk_tier("score").alias("tier"),
    )


def _write_outreach(
    outputs: Outputs, customers: DataFrame, best_model: str, threshold: float
) -> DataFrame:
    outreach = customers.withColumns(
        {
            "best_model": F.lit(best_model),
            "threshold": F.lit(threshold),
            "contact": F.col("score") >= threshold,
        }
    )
    risk_list = decisions.build_risk_list(outreach, [], "customer_id")
    ranked = outreach.join(
        F.broadcast(risk_list.select("customer_id", "rank")), "customer_id", "left"
    )
    columns = (
        "customer_id",
        "split",
        "score AS probability",
        "best_model",
        "threshold",
        "contact",
        "tier",
        "rank",
    )
    return outputs.write(
        risk_list=risk_list.select(
            "rank", "customer_id", "probability", "tier", "contact"
        ),
        risk_summary=decisions.risk_summary(outreach, ["best_model"], "customer_id"),
        customers=ranked.withColumn(
            "tier", decisions.assign_risk_tier("score")
        ).selectExpr(*columns),
    )["customers"]


def _build_tree_inputs(contacts: DataFrame) -> tuple[DataFrame, list[str]]:
    customer_features = build_customer_features(contacts)
    feature_names = get_numeric_columns(customer_features, exclude=NON_FEATURE_COLUMNS)
    assembled = customer_features.fillna(0, feature_names).select(
        "customer_id", LABEL, feature_array(feature_names)
    )
    return assembled.toDF("customer_id", "label", "features"), feature_names


def _score_by_trees(
    contacts: DataFrame, stages: int = BOOSTING_STAGES
) -> tuple[DataFrame, TreeEnsemble]:
    customer_features, feature_names = _build_tree_inputs(contacts)
    customers = _split_customers(customer_features)
    trees = fit_boosted_trees(
        customers.filter("split = 'train'"),
        ["customer_id"],
        feature_names,
        stages=stages,
    )
    return trees.score(customers), trees


def _score_by_sequence(contacts: DataFrame) -> tuple[DataFrame, TrainedNetwork]:
    sequences, _ = build_contact_sequences(contacts)
    customers = _split_customers(
        sequences.selectExpr("customer_id", "label", "flatten(contacts) AS features")
    )
    train = customers.filter("split = 'train'")
    ClassCounts.of(train).require_all()
    statistics = compute_element_stats(train, "features", SEQUENCE_LAYER_SIZES[0])
    customers = customers.withColumn(
        "features", standardize_elements("features", *statistics)
    )
    initial_network = Network.untrained(SEQUENCE_LAYER_SIZES, SEED)
    trained = train_network(
        customers, ["customer_id"], initial_network, SEQUENCE_SCHEDULE
    )
    return (
        customers.withColumn(
            "score", trained.network.probabilities("features")[1]
        ).drop("features"),
        trained,
    )


def _split_customers(customers: DataFrame) -> DataFrame:
    """Split by customer ID. IDs sort in signup order, so the models are tested on newer customers."""
    return ordered_split(materialize(customers), "customer_id", "label")


def _compute_test_metrics(scored: DataFrame) -> DataFrame:
    return evaluate_scores(scored.filter("split = 'test'"), ["split"])


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.filter("split != 'new'").selectExpr(
        "customer_id",
        "split",
        "label",
        "score AS probability",
        f"int(score >= {DEFAULT_THRESHOLD}) AS predicted",
    )
