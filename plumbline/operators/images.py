"""Validation and normalization of images stored as flat pixel arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.arrays import is_valid_image
from plumbline.models.shards import as_array_column, as_matrix

MAX_PIXEL_VALUE = 255
IMAGES_PER_BATCH = 256


def image_checks(images: DataFrame, id_col: str, num_pixels: int) -> DataFrame:
    """Count distinct images per ``verdict``, which is either 'usable' or a rejection reason."""
    verdict = (
        F.when(is_valid_image("pixels", num_pixels, MAX_PIXEL_VALUE), "usable")
        .when(F.isnull("pixels"), "no_pixels")
        .when(F.array_size("pixels") != num_pixels, "wrong_size")
        .when(F.exists("pixels", lambda pixel: pixel.isNull()), "missing_pixels")
        .otherwise("out_of_range")
    )
    return images.groupBy(verdict.alias("verdict")).agg(
        F.count_distinct(id_col).alias("n_images")
    )


def normalize_images(pixels_col: str, side: int) -> Column:
    """Scale the pixels of square images to [0, 1], then centre and deskew each image.

    A dense network is not translation invariant, so it would otherwise have to learn each shape at every position.
    """

    @F.arrow_udf("array<double>")
    def normalize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), IMAGES_PER_BATCH):
                images = (
                    as_matrix(batch[start : start + IMAGES_PER_BATCH]) / MAX_PIXEL_VALUE
                )
                yield as_array_column(_center_and_deskew(images, side))

    return normalize_batches(pixels_col)


def _center_and_deskew(images: np.ndarray, side: int) -> np.ndarray:
    yy, xx = np.indices((side, side)).reshape(2, -1) - (side - 1) / 2
    weights = images / np.maximum(images.sum(axis=1, keepdims=True), 1e-12)

    def mean(values: np.ndarray) -> np.ndarray:
        return (weights * values).sum(axis=1, keepdims=True)

    y_offset = yy - mean(yy)
    shear = mean(y_offset * xx) / np.maximum(mean(y_offset**2), 1)
    # Map each output pixel to its source coordinates in the zero-padded image for bilinear interpolation.
    y, x = (
        np.clip(coord + (side + 1) / 2, 0, side + 1)
        for coord in (yy + mean(yy), xx + mean(xx) + shear * yy)
    )
    padded = np.pad(images.reshape(-1, side, side), ((0, 0), (1, 2), (1, 2)))
    index = np.arange(len(images))[:, None]
    top, left = y.astype(int), x.astype(int)
    corners = ((top + dy, left + dx) for dy in (0, 1) for dx in (0, 1))
    return sum(
        padded[index, row, column] * (1 - abs(y - row)) * (1 - abs(x - column))
        for row, column in corners
    )
