"""Chest scans: calibrate the pretrained networks before applying triage thresholds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.arrays import most_likely_class
from plumbline.functions.categories import is_valid_label, map_values
from plumbline.models.network import Network
from plumbline.operators.calibration import fit_temperatures, softmax_with_temperature
from plumbline.operators.groups import union_tables
from plumbline.operators.triage import miss_risk, triage
from plumbline.plans.scans.supplied import (
    CONDITIONS,
    HEALTHY,
    POLICY,
    build_network_groups,
    score_per_network,
    load_pretrained_networks,
)
from plumbline.runtime import materialize, create_local_df
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import XRAY_SCANS
from plumbline.sources.tables import read_table


def scan_calibration_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit each network's temperature on labelled scans and triage all valid scans before and after calibration.

    Temperature scaling changes the confidence but not the predicted class. The temperature defaults
    to 1 for a network with no labelled scans.

    Writes ``temperatures``, ``validation``, ``miss_risk`` and ``triage``. Returns ``triage``.
    """
    networks = load_pretrained_networks(spark, source)
    scored_df = materialize(_score_scans(spark, source, networks))
    label_index = map_values(
        "label", {name: index for index, name in enumerate(CONDITIONS)}
    )
    labelled_df = scored_df.filter(is_valid_label("label", CONDITIONS)).withColumn(
        "truth", label_index
    )
    default_temperatures = dict.fromkeys(networks, 1.0)
    temperatures = default_temperatures | fit_temperatures(labelled_df, "network")
    triage_by_stage = {
        "before": _triage_calibrated(labelled_df, default_temperatures),
        "after": _triage_calibrated(labelled_df, temperatures),
    }
    network_groups = build_network_groups(spark, networks)
    risk_by_stage = {
        stage: miss_risk(df, ["network"], HEALTHY, network_groups)
        for stage, df in triage_by_stage.items()
    }
    return Outputs(spark, output).write(
        temperatures=create_local_df(
            spark, temperatures.items(), "network string, temperature double"
        ),
        validation=_compute_validation_metrics(
            union_tables("calibration", triage_by_stage)
        ),
        miss_risk=union_tables("calibration", risk_by_stage),
        triage=_compare_calibration(scored_df, temperatures),
    )["triage"]


def score_scans(spark: SparkSession, source: str, *, model: str) -> DataFrame:
    """Triage new scans using the temperatures saved by the calibration job in the ``model`` directory."""
    temperatures = dict(Outputs(spark, model).read("temperatures").collect())
    return _compare_calibration(
        _score_scans(spark, source, load_pretrained_networks(spark, source)),
        temperatures,
    )


def _score_scans(
    spark: SparkSession, source: str, networks: Mapping[str, Network]
) -> DataFrame:
    scans = read_table(spark, source, XRAY_SCANS).select("scan_id", "label", "pixels")
    scored_df = score_per_network(scans, networks, Network.scores, "scores").filter(
        "scores IS NOT NULL"
    )
    return scored_df.withColumn("predicted", most_likely_class("scores", CONDITIONS))


def _triage_calibrated(
    scored_df: DataFrame, temperatures: Mapping[str, float]
) -> DataFrame:
    with_temperature_df = scored_df.withColumn(
        "temperature", map_values("network", temperatures, 1.0)
    )
    return triage(
        with_temperature_df.withColumn(
            "confidence", F.array_max(softmax_with_temperature("scores", "temperature"))
        ),
        POLICY,
    )


def _compare_calibration(
    scored_df: DataFrame, temperatures: Mapping[str, float]
) -> DataFrame:
    uncalibrated_df = _triage_calibrated(scored_df, dict.fromkeys(temperatures, 1.0))
    comparison_df = _triage_calibrated(
        uncalibrated_df.withColumnsRenamed(
            {"confidence": "raw_confidence", "tier": "raw_tier"}
        ),
        temperatures,
    )
    triage_cols = ["predicted", "raw_confidence", "confidence", "raw_tier", "tier"]
    return comparison_df.select("network", "scan_id", "temperature", *triage_cols)


def _compute_validation_metrics(triaged_df: DataFrame) -> DataFrame:
    # Derive the log loss from ``confidence`` (the top class probability) to avoid underflow.
    loss = F.expr("(array_max(scores) - scores[truth]) / temperature - ln(confidence)")
    return triaged_df.groupBy("network", "calibration").agg(
        F.count("*").alias("n_scans"),
        F.avg(loss).alias("loss"),
        F.expr("avg(int(predicted = label)) AS accuracy"),
        F.avg("confidence").alias("mean_confidence"),
    )
