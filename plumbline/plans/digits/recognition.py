"""Handwritten digit recognition with a ten-class neural network, and transfer learning to text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.arrays import is_valid_image, one_hot
from plumbline.functions.categories import BINARY_LABELS, is_valid_label
from plumbline.models.linear import fit_head
from plumbline.models.network import Network
from plumbline.models.training import (
    SEED,
    TrainingSchedule,
    TrainedNetwork,
    train_network,
)
from plumbline.operators.evaluation import (
    to_predictions,
    build_classification_report,
    confusion_matrix,
    evaluate_scores,
    with_prediction,
)
from plumbline.operators.images import MAX_PIXEL_VALUE, image_checks, normalize_images
from plumbline.operators.profiling import compute_class_balance
from plumbline.operators.splits import ordered_split, stratified_split
from plumbline.plans.posts.corpus import post_clean_text, with_char_grid
from plumbline.runtime import materialize, run_concurrently, repartition_small_scan
from plumbline.sources.outputs import Outputs
from plumbline.sources.schemas import DIGIT_IMAGES
from plumbline.sources.tables import read_table

SIDE = 28
DIGITS = tuple(range(10))
LAYER_SIZES = (SIDE * SIDE, 128, len(DIGITS))
# With more epochs the network overfits to label noise and the validation loss rises.
SCHEDULE = TrainingSchedule(epochs=20, report_every=10)


def digit_image_prepare(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Scale valid images to [0, 1] and one-hot encode their labels. Side output: ``image_checks``."""
    Outputs(spark, output).write(image_checks=digit_image_checks(spark, source))
    return _read_usable_images(spark, source).select(
        "image_id",
        "subset_name",
        F.expr(
            f"transform(pixels, pixel -> float(pixel / {MAX_PIXEL_VALUE})) AS scaled"
        ),
        F.expr(f"float(array_min(pixels) / {MAX_PIXEL_VALUE}) AS min_value"),
        F.expr(f"float(array_max(pixels) / {MAX_PIXEL_VALUE}) AS max_value"),
        "label",
        one_hot("label", len(DIGITS)).alias("one_hot"),
    )


def digit_image_checks(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of valid images and the rejection reasons for the rest."""
    return image_checks(
        read_table(spark, source, DIGIT_IMAGES), "image_id", SIDE * SIDE
    )


def digit_recognition_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a digit classifier from raw pixel arrays and return its predictions on the test images.

    Each image is centred and deskewed before it is passed to the network.

    Writes ``image_checks``, ``class_balance``, ``history``, ``network``, ``test_report``,
    ``confusion_matrix`` and the returned ``predictions``.
    """
    outputs = Outputs(spark, output)
    images = _read_usable_images(spark, source)
    trained = _train(images)
    test_scores = images.filter("subset_name = 'test'").select(
        "image_id",
        "label",
        trained.network.probabilities(normalize_images("pixels", SIDE)).alias(
            "probabilities"
        ),
    )
    predictions = outputs.keep("predictions", with_prediction(test_scores, DIGITS))
    labelled = predictions.filter("label IS NOT NULL")
    outputs.write(
        image_checks=lambda: digit_image_checks(spark, source),
        class_balance=lambda: compute_class_balance(
            images.filter("subset_name = 'train'"), ["label"]
        ),
        history=trained.history,
        network=lambda: trained.network.to_frame(spark, "digits"),
        test_report=lambda: build_classification_report(labelled, [], DIGITS),
        confusion_matrix=lambda: confusion_matrix(labelled, [], DIGITS),
    )
    return predictions


def digit_to_text_transfer_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify posts with a logistic head on the frozen digit network's embeddings of their character grids.

    Stroke features carry little signal for text, so they are expected to transfer poorly.

    Writes ``head``, ``test_report``, ``test_metrics``, ``confusion_matrix`` and the returned ``predictions``.
    """
    outputs = Outputs(spark, output)
    labelled = post_clean_text(spark, source).filter(is_valid_label("label"))
    trained, posts = run_concurrently(
        spark,
        lambda: _train(_read_usable_images(spark, source)),
        lambda: stratified_split(materialize(labelled), "post_id", "label"),
    )
    columns = ["post_id", "label", "split"]
    embeddings = materialize(
        with_char_grid(posts).select(
            *columns, trained.network.hidden("grid").alias("features")
        )
    )
    head = fit_head(embeddings.filter("split = 'train'"))
    scored = to_predictions(
        materialize(
            embeddings.select(*columns, head.probability("features").alias("score"))
        )
    )
    test_scores = scored.filter("split = 'test'")
    return outputs.write(
        test_report=lambda: build_classification_report(
            test_scores, ["split"], BINARY_LABELS
        ),
        test_metrics=lambda: evaluate_scores(test_scores, ["split"]),
        confusion_matrix=lambda: confusion_matrix(
            test_scores, ["split"], BINARY_LABELS
        ),
        head=head.to_frame(spark),
        predictions=scored.selectExpr(*columns, "score AS probability", "predicted"),
    )["predictions"]


def _read_usable_images(spark: SparkSession, source: str) -> DataFrame:
    images = repartition_small_scan(read_table(spark, source, DIGIT_IMAGES), "image_id")
    valid_images = images.filter(is_valid_image("pixels", SIDE * SIDE, MAX_PIXEL_VALUE))
    return valid_images.withColumn(
        "label", F.when(is_valid_label("label", DIGITS), F.col("label"))
    )


def _train(images: DataFrame) -> TrainedNetwork:
    features = normalize_images("pixels", SIDE).alias("features")
    train_subset = images.filter("subset_name = 'train'").select(
        "image_id", "label", features
    )
    split_images = ordered_split(
        materialize(train_subset),
        "image_id",
        "label",
        DIGITS,
        train=0.9,
        rest="validation",
    )
    return train_network(
        split_images, ["image_id"], Network.untrained(LAYER_SIZES, SEED), SCHEDULE
    )
