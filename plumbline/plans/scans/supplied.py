"""Chest scans: subgroup checks, plus scoring, evaluation and triage with pretrained networks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.arrays import is_valid_image
from plumbline.functions.categories import is_valid_label, fill_null_with_unknown
from plumbline.models.network import Network, read_networks
from plumbline.operators.evaluation import (
    build_classification_report,
    confusion_matrix,
    compute_recall_by_class,
    with_prediction,
)
from plumbline.operators.images import MAX_PIXEL_VALUE, image_checks
from plumbline.operators.profiling import compute_subgroup_crosstab
from plumbline.operators.rebalancing import sample_class_balanced, repeat_rows
from plumbline.operators.splits import SEED
from plumbline.operators.triage import TriagePolicy, miss_risk, triage
from plumbline.runtime import materialize, create_local_df
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import NETWORK_WEIGHTS, XRAY_SCANS
from plumbline.sources.tables import read_table

SIDE = 16
PIXELS = SIDE * SIDE
# Class labels, in network output order.
CONDITIONS = ("normal", "pneumonia", "covid19", "tuberculosis", "effusion")
HEALTHY = "normal"
# Contagious conditions are never classified without human review.
POLICY = TriagePolicy(always_review=("covid19", "tuberculosis"))


def scan_subgroup_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Compute class counts and proportions by hospital and by image quality to expose subgroup bias."""
    scans = read_table(spark, source, XRAY_SCANS).drop("pixels").distinct()
    return compute_subgroup_crosstab(
        scans, ["hospital", "image_quality"], "label", CONDITIONS
    )


def scan_balanced_resample(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Draw a class-balanced sample and return the number of times each labelled scan was sampled.

    Also writes ``resampled``, with one row per sampled copy of a scan.
    """
    scans = read_table(spark, source, XRAY_SCANS)
    sample_counts = sample_class_balanced(
        scans.select("scan_id", "label").distinct(),
        "scan_id",
        "label",
        CONDITIONS,
        seed,
    )
    sampled_df = scans.dropDuplicates(["scan_id"]).join(
        sample_counts.select("scan_id", "copies"), "scan_id"
    )
    Outputs(spark, output).write(
        resampled=repeat_rows(sampled_df, "copies").drop("copies")
    )
    return sample_counts


def scan_batch_score(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return class probabilities, predicted condition and confidence for each valid scan and network.

    Also writes ``image_checks`` as Parquet and ``unlabelled_predictions`` as CSV.
    """
    predictions = materialize(
        _predict_scans(spark, source).filter("probabilities IS NOT NULL")
    )
    outputs = Outputs(spark, output)
    outputs.write(
        image_checks=image_checks(
            read_table(spark, source, XRAY_SCANS), "scan_id", PIXELS
        )
    )
    outputs.write_csv(
        unlabelled_predictions=unlabelled_predictions(
            predictions, ["network", "scan_id"]
        )
    )
    return predictions.select(
        "network", "scan_id", "probabilities", "predicted", "confidence"
    )


def scan_hidden_features(spark: SparkSession, source: str) -> DataFrame:
    """Extract an embedding for every valid scan from each network's last hidden layer."""
    scans = read_table(spark, source, XRAY_SCANS).select("scan_id", "pixels")
    embeddings = score_per_network(
        scans, load_pretrained_networks(spark, source), Network.hidden, "hidden"
    )
    return embeddings.filter("hidden IS NOT NULL").select(
        "network", "scan_id", "hidden"
    )


def scan_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted conditions for each network."""
    networks = load_pretrained_networks(spark, source)
    labelled_df = _filter_labelled_predictions(_predict_scans(spark, source, networks))
    return confusion_matrix(
        labelled_df, ["network"], CONDITIONS, build_network_groups(spark, networks)
    )


def scan_classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Report per-class precision, recall and F1, plus averages, accuracy and loss, for each network."""
    return build_classification_report(
        _filter_labelled_predictions(_predict_scans(spark, source)),
        ["network"],
        CONDITIONS,
    )


def scan_recall_by_site(spark: SparkSession, source: str) -> DataFrame:
    """Compute recall per condition, network and hospital, ranking conditions worst first and networks best first."""
    labelled_df = _filter_labelled_predictions(
        _predict_scans(spark, source)
    ).withColumn("hospital", fill_null_with_unknown("hospital"))
    rank_window = Window.partitionBy("hospital", "label").orderBy(
        F.desc("recall"), "network"
    )
    return compute_recall_by_class(labelled_df, ["network", "hospital"]).withColumn(
        "network_rank", F.row_number().over(rank_window)
    )


def scan_saliency_maps(spark: SparkSession, source: str) -> DataFrame:
    """Compute the first network's mean saliency map per condition, for correct and incorrect predictions.

    ``saliency`` is the mean attribution of the pixel at ``(pixel_row, pixel_column)`` for the
    predicted condition. Negative attributions are clipped to zero before averaging.
    """
    network = load_first_network(spark, source)
    scans = read_table(spark, source, XRAY_SCANS)
    valid_df = scans.filter(
        is_valid_label("label", CONDITIONS) & usable_pixels().isNotNull()
    ).dropDuplicates(["scan_id"])
    saliency_df = valid_df.select(
        "label",
        network.probabilities("pixels", MAX_PIXEL_VALUE).alias("probabilities"),
        network.saliency("pixels", MAX_PIXEL_VALUE).alias("evidence"),
    )
    return (
        with_prediction(saliency_df, CONDITIONS)
        .selectExpr(
            "label",
            "predicted = label AS is_correct",
            "posexplode(evidence) AS (pixel, evidence)",
        )
        .groupBy("label", "is_correct", "pixel")
        .agg(
            F.count("*").alias("n_scans"),
            F.expr("avg(greatest(evidence, 0)) AS saliency"),
        )
        .selectExpr(
            "label",
            "is_correct",
            f"int(pixel div {SIDE}) AS pixel_row",
            f"pixel % {SIDE} AS pixel_column",
            "n_scans",
            "saliency",
        )
    )


def scan_triage_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    auto_from: float = POLICY.auto_from,
    review_from: float = POLICY.review_from,
) -> DataFrame:
    """Route every scan to automatic classification, human review or a rescan, for each network.

    Also writes ``triage_report`` as CSV.
    """
    triaged_df = triage(
        _predict_scans(spark, source),
        replace(POLICY, auto_from=auto_from, review_from=review_from),
    )
    report = materialize(
        triaged_df.select(
            "network", "scan_id", "predicted", "confidence", "tier", "overridden"
        )
    )
    Outputs(spark, output).write_csv(triage_report=report)
    return report


def scan_triage_miss_risk(spark: SparkSession, source: str) -> DataFrame:
    """Compute the risk of false negatives (disease classified as normal) per network and triage tier."""
    networks = load_pretrained_networks(spark, source)
    labelled_df = _predict_scans(spark, source, networks).filter(
        is_valid_label("label", CONDITIONS)
    )
    return miss_risk(
        triage(labelled_df, POLICY),
        ["network"],
        HEALTHY,
        build_network_groups(spark, networks),
    )


def load_pretrained_networks(spark: SparkSession, source: str) -> dict[str, Network]:
    """Load the pretrained networks, keyed by name.

    Raises :class:`ValueError` if there are none, or if a network's input and output sizes do not
    match the number of pixels and conditions.
    """
    networks = read_networks(read_table(spark, source, NETWORK_WEIGHTS))
    if not networks:
        raise ValueError(f"There is no network in {source}.")
    for name, network in networks.items():
        if (network.sizes[0], network.sizes[-1]) != (PIXELS, len(CONDITIONS)):
            raise ValueError(
                f"Network {name} has the sizes {network.sizes}, not {PIXELS} to {len(CONDITIONS)}."
            )
    return networks


def load_first_network(spark: SparkSession, source: str) -> Network:
    """Load the pretrained network whose name sorts first."""
    return next(iter(load_pretrained_networks(spark, source).values()))


def usable_pixels() -> Column:
    """Return the ``pixels`` column, with null for invalid images."""
    return F.when(is_valid_image("pixels", PIXELS, MAX_PIXEL_VALUE), F.col("pixels"))


def unlabelled_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select predictions for scans without a valid label, with one probability column per class."""
    probability_cols = (
        F.col("probabilities")[index].alias(f"p_{name}")
        for index, name in enumerate(CONDITIONS)
    )
    unlabelled_df = predictions.filter(
        ~is_valid_label("label", CONDITIONS).eqNullSafe(True)
    )
    return unlabelled_df.select(*keys, "predicted", "confidence", *probability_cols)


def score_per_network(
    scans: DataFrame,
    networks: Mapping[str, Network],
    score_fn: Callable[[Network, Column, float], Column],
    output_col: str,
) -> DataFrame:
    """Apply ``score_fn`` with every network, returning one row per scan and network.

    Scans are deduplicated after scoring to avoid shuffling the pixel arrays.
    """
    pixels = usable_pixels()
    outputs = F.array(
        *(score_fn(network, pixels, MAX_PIXEL_VALUE) for network in networks.values())
    )
    scored_df = (
        scans.withColumn("_outputs", outputs).drop("pixels").dropDuplicates(["scan_id"])
    )
    exploded_outputs = F.explode(
        F.map_from_arrays(F.lit(list(networks)), "_outputs")
    ).alias("network", output_col)
    return scored_df.select("*", exploded_outputs).drop("_outputs")


def _predict_scans(
    spark: SparkSession, source: str, networks: Mapping[str, Network] | None = None
) -> DataFrame:
    scans = read_table(spark, source, XRAY_SCANS)
    scored_df = score_per_network(
        scans,
        networks or load_pretrained_networks(spark, source),
        Network.probabilities,
        "probabilities",
    )
    return with_prediction(scored_df, CONDITIONS)


def _filter_labelled_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        is_valid_label("label", CONDITIONS) & F.isnotnull("probabilities")
    )


def build_network_groups(
    spark: SparkSession, networks: Mapping[str, Network]
) -> DataFrame:
    """Build a DataFrame of network names so that reports include networks with no matching rows."""
    return create_local_df(spark, [(name,) for name in networks], "network string")
