"""Chest scans: compare transfer learning strategies for adapting pretrained networks to local scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.categories import map_values
from plumbline.models.classes import ClassCounts
from plumbline.models.linear import fit_softmax
from plumbline.models.network import SIGMOID, Network
from plumbline.models.training import SEED, TrainingSchedule, train_network
from plumbline.operators.evaluation import compute_recall_by_class, with_prediction
from plumbline.operators.images import MAX_PIXEL_VALUE
from plumbline.operators.rebalancing import repeat_rows
from plumbline.operators.scaling import compute_element_stats, standardize_elements
from plumbline.plans.scans.screening import split_scans
from plumbline.plans.scans.supplied import (
    CONDITIONS,
    POLICY,
    load_pretrained_networks,
    usable_pixels,
)
from plumbline.runtime import materialize, run_concurrently
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import XRAY_SCANS
from plumbline.sources.tables import read_table

SCHEDULE = TrainingSchedule(epochs=60, report_every=60)
# Ordered by number of retrained layers, ascending.
STRATEGIES = ("frozen", "fine_tuned", "scratch")


def scan_fine_tune_comparison(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare per-class test recall of three adaptation strategies and flag the safest for each network.

    'frozen' fits only a new output layer, 'fine_tuned' trains the top two layers starting from their
    pretrained weights, and 'scratch' trains the same layer sizes from random weights. All use the same
    split and weight the classes roughly equally. Strategies are ranked by highest ``critical_recall``
    (the minimum recall across contagious conditions), then highest ``macro_recall``, then fewest
    retrained layers.

    Also writes ``networks``, with each model named ``<network>/<strategy>``.
    """
    backbones = load_pretrained_networks(spark, source)
    scans = read_table(spark, source, XRAY_SCANS).select(
        "scan_id", "label", usable_pixels().alias("pixels")
    )
    split_df = split_scans(scans.filter("pixels IS NOT NULL"))
    train = split_df.filter("split = 'train'")
    layer_sizes = {name: tuple(network.sizes) for name, network in backbones.items()}
    training_tasks = {
        sizes: partial(_train_from_scratch, sizes, train)
        for sizes in layer_sizes.values()
    }
    for name, network in backbones.items():
        training_tasks[name, "frozen"] = partial(_replace_head, network, train)
        training_tasks[name, "fine_tuned"] = partial(_fine_tune, network, train)
    fitted = dict(
        zip(training_tasks, run_concurrently(spark, *training_tasks.values()))
    )
    fitted |= {(name, "scratch"): fitted[sizes] for name, sizes in layer_sizes.items()}
    networks = {
        (name, strategy): fitted[name, strategy]
        for name in backbones
        for strategy in STRATEGIES
    }
    weight_dfs = (
        network.to_frame(spark, "/".join(key)) for key, network in networks.items()
    )
    Outputs(spark, output).write(
        networks=reduce(DataFrame.union, weight_dfs).coalesce(1)
    )
    return _compare_strategies(networks, split_df.filter("split = 'test'"))


def _replace_head(network: Network, train: DataFrame) -> Network:
    head = fit_softmax(
        train.select(
            "label", network.hidden("pixels", MAX_PIXEL_VALUE).alias("features")
        ),
        CONDITIONS,
    )
    return Network([*network.layers[:-1], *head.layers], network.activations)


def _fine_tune(network: Network, train: DataFrame) -> Network:
    """Fine-tune the top two layers with a sigmoid hidden activation, keeping the lower layers frozen."""
    if len(network.layers) < 2:
        return _replace_head(network, train)
    backbone = Network(network.layers[:-1], network.activations[:-1])
    features_df = materialize(
        train.select(
            "scan_id",
            "label",
            backbone.hidden("pixels", MAX_PIXEL_VALUE).alias("features"),
        )
    )
    head = _train_balanced(
        features_df, network.sizes[-3:], Network(network.layers[-2:], [SIGMOID])
    )
    return Network(
        [*network.layers[:-2], *head.layers], [*backbone.activations, SIGMOID]
    )


def _train_from_scratch(sizes: Sequence[int], train: DataFrame) -> Network:
    return _train_balanced(
        train.selectExpr(
            "scan_id",
            "label",
            f"transform(pixels, x -> x / {MAX_PIXEL_VALUE}) AS features",
        ),
        sizes,
    )


def _train_balanced(
    train: DataFrame, sizes: Sequence[int], initial_network: Network | None = None
) -> Network:
    """Train on standardized features, oversampling the minority classes.

    Both ``initial_network`` and the returned network take unstandardized features.
    """
    feature_stats = compute_element_stats(train, "features", sizes[0])
    means, stddevs = map(np.array, feature_stats)
    class_counts = ClassCounts.of(train, classes=CONDITIONS).rows
    prepared_df = train.withColumns(
        {
            "features": standardize_elements("features", *feature_stats),
            "copies": map_values(
                "label",
                {
                    name: round(max(class_counts.values()) / n)
                    for name, n in class_counts.items()
                },
            ),
            "label": map_values(
                "label", {name: index for index, name in enumerate(CONDITIONS)}
            ),
            "split": F.lit("train"),
        }
    )
    initial_network = (
        initial_network.standardising(-means / stddevs, 1 / stddevs)
        if initial_network
        else Network.untrained(sizes, SEED)
    )
    result = train_network(
        repeat_rows(prepared_df, "copies"),
        ["scan_id", "copy_no"],
        initial_network,
        SCHEDULE,
    )
    return result.network.standardising(means, stddevs)


def _compare_strategies(
    networks: Mapping[tuple[str, str], Network], test: DataFrame
) -> DataFrame:
    prediction_structs = (
        F.struct(*map(F.lit, key), network.probabilities("pixels", MAX_PIXEL_VALUE))
        for key, network in networks.items()
    )
    scored_df = test.select(
        "label",
        F.inline(F.array(*prediction_structs)).alias(
            "network", "strategy", "probabilities"
        ),
    )
    critical_labels = ", ".join(f"'{name}'" for name in POLICY.always_review)
    strategy_window = "OVER (PARTITION BY network, strategy)"
    safety_order = f"ORDER BY critical_recall DESC, macro_recall DESC, find_in_set(strategy, '{','.join(STRATEGIES)}')"
    return (
        compute_recall_by_class(
            with_prediction(scored_df, CONDITIONS), ["network", "strategy"]
        )
        .selectExpr(
            *("network", "strategy", "label", "support", "n_correct", "recall"),
            f"round(avg(recall) {strategy_window}, 12) AS macro_recall",
            f"min(IF(label IN ({critical_labels}), recall, NULL)) {strategy_window} AS critical_recall",
        )
        .selectExpr(
            "*", f"rank() OVER (PARTITION BY network {safety_order}) = 1 AS is_safest"
        )
    )
