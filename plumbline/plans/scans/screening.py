"""Chest scans: screening with a frozen backbone and a classification head trained on local scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.categories import fill_null_with_unknown
from plumbline.models.linear import fit_softmax
from plumbline.models.network import Network, read_networks
from plumbline.operators.evaluation import (
    build_classification_report,
    confusion_matrix,
    compute_recall_by_class,
    with_prediction,
)
from plumbline.operators.images import MAX_PIXEL_VALUE, image_checks
from plumbline.operators.splits import stratified_split
from plumbline.operators.triage import miss_risk, triage
from plumbline.plans.scans.supplied import (
    CONDITIONS,
    HEALTHY,
    PIXELS,
    POLICY,
    load_first_network,
    scan_subgroup_crosstab,
    unlabelled_predictions,
    usable_pixels,
)
from plumbline.runtime import materialize, run_concurrently
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import XRAY_SCANS
from plumbline.sources.tables import read_table


def scan_screening_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a five-class head on a frozen backbone, score the scans and assign one of three triage tiers.

    Writes ``image_checks``, ``subgroups``, ``head``, ``test_report``, ``confusion_matrix``,
    ``recall_by_hospital`` and ``predictions`` as Parquet, and ``unlabelled_predictions``,
    ``triage_report`` and ``miss_risk`` as CSV. Returns ``predictions``.
    """
    outputs = Outputs(spark, output)
    scans = read_table(spark, source, XRAY_SCANS)
    features_col = (
        load_first_network(spark, source)
        .hidden("pixels", MAX_PIXEL_VALUE)
        .alias("features")
    )
    split_df = split_scans(
        scans.filter(usable_pixels().isNotNull()).select(
            "scan_id", "hospital", "label", features_col
        )
    )
    train_df = split_df.filter("split = 'train'")
    outputs.write(
        head=lambda: fit_softmax(train_df, CONDITIONS).to_frame(spark, "head"),
        image_checks=lambda: image_checks(scans, "scan_id", PIXELS),
        subgroups=lambda: scan_subgroup_crosstab(spark, source),
    )
    scored_df = split_df.withColumn(
        "probabilities", load_head(outputs).probabilities("features")
    ).drop("features")
    triaged_df = materialize(triage(with_prediction(scored_df, CONDITIONS), POLICY))
    test_df = triaged_df.filter("split = 'test'").withColumn(
        "hospital", fill_null_with_unknown("hospital")
    )
    written_tables, _ = run_concurrently(
        spark,
        lambda: outputs.write(
            test_report=build_classification_report(test_df, ["split"], CONDITIONS),
            confusion_matrix=confusion_matrix(test_df, ["split"], CONDITIONS),
            recall_by_hospital=compute_recall_by_class(test_df, ["hospital"]),
            predictions=triaged_df.select(
                "scan_id",
                "label",
                "split",
                "probabilities",
                "predicted",
                "confidence",
                "tier",
            ),
        ),
        lambda: outputs.write_csv(
            unlabelled_predictions=unlabelled_predictions(triaged_df, ["scan_id"]),
            triage_report=triaged_df.select(
                "scan_id", "predicted", "confidence", "tier", "overridden"
            ),
            miss_risk=miss_risk(test_df, ["split"], HEALTHY),
        ),
    )
    return written_tables["predictions"]


def load_head(outputs: Outputs) -> Network:
    """Load the head saved by :func:`scan_screening_job`, raising :class:`FileNotFoundError` if it is missing."""
    return read_networks(outputs.read("head"))["head"]


def split_scans(scans: DataFrame) -> DataFrame:
    """Deduplicate by ``scan_id`` and hold out a 20% test set, stratified by condition."""
    return stratified_split(
        materialize(scans.dropDuplicates(["scan_id"])), "scan_id", "label", CONDITIONS
    )
