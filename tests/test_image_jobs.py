"""Tests for the holdout accuracy and reports of the digit and chest X-ray jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from plumbline.operators.images import normalize_images
from plumbline.plans import digits, scans
from plumbline.plans.scans.screening import load_head
from plumbline.plans.scans.supplied import CONDITIONS
from plumbline.runtime import create_local_df
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import DIGIT_IMAGES, NETWORK_WEIGHTS, XRAY_SCANS
from tests.support import auc, collect_sorted_rows, write_table


def read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")))


def test_rejected_images_are_counted_by_reason(spark, tmp_path):
    blank = [0] * 784
    images = [blank, blank, None, blank[1:], [None, *blank[1:]], [256, *blank[1:]]]
    source = write_table(
        tmp_path,
        DIGIT_IMAGES,
        [(n, "train", pixels, 1) for n, pixels in enumerate(images)],
    )
    expected = {
        "usable": 2,
        "no_pixels": 1,
        "wrong_size": 1,
        "missing_pixels": 1,
        "out_of_range": 1,
    }
    assert dict(digits.digit_image_checks(spark, source).collect()) == expected


def test_normalize_images_is_invariant_to_translation_and_skew(spark):
    images = np.zeros((3, 9, 9), int)
    images[0, 2:7, 4] = images[1, range(5), range(1, 6)] = 255
    df = create_local_df(
        spark,
        enumerate(images.reshape(3, -1).tolist()),
        "id int, pixels array<smallint>",
    )
    straight, slanted, blank = (
        pixels
        for _, pixels in collect_sorted_rows(
            df.select("id", normalize_images("pixels", 9).alias("x"))
        )
    )
    assert (
        np.allclose(straight, images[0].ravel() / 255)
        and np.allclose(slanted, straight)
        and not any(blank)
    )


def test_digit_recognition_is_accurate_and_reports_match_predictions(
    spark, tables, tmp_path
):
    predictions = digits.digit_recognition_job(spark, tables, str(tmp_path)).toPandas()
    probs = np.stack(predictions.probabilities)
    labelled = predictions.dropna(subset="label")
    assert np.allclose(probs.sum(axis=1), 1) and np.array_equal(
        probs.argmax(axis=1), predictions.predicted
    )
    accuracy = labelled.predicted.eq(labelled.label).mean()
    assert accuracy >= 0.85 and np.allclose(
        pd.read_parquet(tmp_path / "test_report").accuracy, accuracy
    )
    assert pd.read_parquet(tmp_path / "confusion_matrix").n.sum() == len(labelled)
    history = pd.read_parquet(tmp_path / "history").iloc[0]
    assert history.n_train == (history.n_train + history.n_validation) * 9 // 10


def test_digit_to_text_transfer_head_fits_training_posts(spark, small_tables, tmp_path):
    scored = digits.digit_to_text_transfer_job(
        spark, small_tables, str(tmp_path)
    ).toPandas()
    train = scored[scored.split == "train"]
    assert (
        auc(train.label, train.probability) > 0.5
        and pd.read_parquet(tmp_path / "head").converged.all()
    )
    assert scored.predicted.eq(scored.probability >= 0.5).all()
    assert pd.read_parquet(tmp_path / "test_report").set_index("item").support[
        "macro"
    ] == len(scored) - len(train)


def test_screening_meets_macro_recall_target_and_routes_contagious_cases_to_review(
    spark, tables, tmp_path
):
    with pytest.raises(FileNotFoundError, match="saved head"):
        load_head(Outputs(spark, str(tmp_path)))
    screened = scans.scan_screening_job(spark, tables, str(tmp_path)).toPandas()
    test = screened[screened.split == "test"]
    assert test.predicted.eq(test.label).groupby(test.label).mean().mean() >= 0.7
    rules = [
        screened.predicted.isin(["covid19", "tuberculosis"]),
        screened.confidence >= 0.85,
        screened.confidence >= 0.5,
    ]
    assert (
        screened.tier.tolist()
        == np.select(rules, ["review", "auto", "review"], "rescan").tolist()
    )
    unlabelled = screened[~screened.label.isin(CONDITIONS)]
    assert sorted(
        read_csv_folder(tmp_path / "unlabelled_predictions").scan_id
    ) == sorted(unlabelled.scan_id)
    assert read_csv_folder(tmp_path / "miss_risk").n_scans.sum() == len(test)


def test_fine_tuning_updates_only_unfrozen_layers_and_selects_one_safest_strategy(
    spark, tables, tmp_path
):
    recalls = scans.scan_fine_tune_comparison(spark, tables, str(tmp_path)).toPandas()
    pretrained = pd.read_parquet(f"{tables}/network_weights.parquet")
    assert (
        set(recalls.network) == set(pretrained.network)
        and recalls.macro_recall.min() >= 0.5
    )
    for _, group in recalls.groupby("network"):
        safest = group[group.is_safest]
        assert len(group) == 15 and safest.strategy.nunique() == 1
        assert (
            set(safest.critical_recall) == {group.critical_recall.max()}
            and safest.macro_recall.min() >= 0.7
        )
    adapted = pd.read_parquet(tmp_path / "networks")
    adapted[["network", "strategy"]] = adapted.network.str.split("/", expand=True)
    units = adapted.merge(pretrained, on=["network", "layer_no", "unit_no"])
    retrained_layers = (
        units[units.bias_x != units.bias_y].groupby("strategy").layer_no.agg(set)
    )
    assert retrained_layers.to_dict() == {
        "frozen": {3},
        "fine_tuned": {2, 3},
        "scratch": {1, 2, 3},
    }


def test_resampled_output_matches_copy_counts(spark, awkward_tables, tmp_path):
    copy_counts_df = scans.scan_balanced_resample(spark, awkward_tables, str(tmp_path))
    output_counts = pd.read_parquet(tmp_path / "resampled").scan_id.value_counts()
    assert output_counts.to_dict() == dict(
        collect_sorted_rows(copy_counts_df.where("copies > 0"), "scan_id", "copies")
    )


def test_batch_scoring_accounts_for_every_scan(spark, awkward_tables, tmp_path):
    scored_df = scans.scan_batch_score(spark, awkward_tables, str(tmp_path))
    check_counts = (
        pd.read_parquet(tmp_path / "image_checks").set_index("verdict").n_images
    )
    assert check_counts.sum() == 70 and scored_df.count() == 2 * check_counts["usable"]
    assert np.allclose(
        read_csv_folder(tmp_path / "unlabelled_predictions")
        .filter(like="p_")
        .sum(axis=1),
        1,
    )


def test_batch_scoring_rejects_network_with_incompatible_shape(spark, tmp_path):
    write_table(tmp_path, XRAY_SCANS, [])
    with pytest.raises(ValueError, match=r"Network tiny has the sizes \[2, 1\]"):
        scans.scan_batch_score(
            spark,
            write_table(
                tmp_path, NETWORK_WEIGHTS, [("tiny", 1, 0, 0.0, [1.0, 1.0], None)]
            ),
        )


def test_saliency_maps_cover_every_pixel_for_correct_and_incorrect_predictions(
    spark, awkward_tables
):
    maps = (
        scans.scan_saliency_maps(spark, awkward_tables)
        .toPandas()
        .groupby(["label", "is_correct"])
    )
    confusion = (
        scans.scan_confusion_matrix(spark, awkward_tables)
        .where("network = 'A' AND n > 0")
        .toPandas()
    )
    assert (
        maps.n_scans.max().to_dict()
        == confusion.n.groupby(
            [confusion.actual, confusion.actual == confusion.predicted]
        )
        .sum()
        .to_dict()
    )
    assert (
        maps.size().eq(256).all()
        and maps.saliency.min().ge(0).all()
        and maps.saliency.max().gt(0).all()
    )
