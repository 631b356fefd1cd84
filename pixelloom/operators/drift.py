"""Measure input drift between feed images and training images. No feed labels are required."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.functions.images import scale_pixel
from pixelloom.functions.matrices import chunk_slices, to_matrix
from pixelloom.functions.times import utc_date
from pixelloom.operators.dataset import clean_examples
from pixelloom.operators.feeds import filter_valid_images
from pixelloom.operators.repeats import deduplicate_by_key
from pixelloom.schemas import DEFAULT_SPEC, MAX_PIXEL, TRAIN, ImageSpec


def _compute_group_means(images: DataFrame, group: Column, n_pixels: int) -> DataFrame:
    """Compute the ``mean`` over ``n`` valid images for each integer ``group`` and ``place``.

    ``place`` indexes the pixels, followed by the bins of the grayscale histogram. Tasks compute
    integer partial sums, so images are never exploded and the result is independent of partitioning.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["pixels"], n_pixels)
            group_ids = batch["group"].to_numpy()
            for group_id in np.unique(group_ids):
                group_images = matrix[group_ids == group_id]
                chunks = (
                    group_images[rows].ravel()
                    for rows in chunk_slices(*group_images.shape)
                )
                histogram = sum(
                    np.bincount(chunk, minlength=MAX_PIXEL + 1) for chunk in chunks
                )
                totals = np.append(group_images.sum(axis=0, dtype=np.int64), histogram)
                yield pa.record_batch(
                    {"group": [group_id], "n": [len(group_images)], "totals": [totals]}
                )

    return (
        images.select(group.cast("bigint").alias("group"), "pixels")
        .mapInArrow(
            compute_partial_sums, "group BIGINT, n BIGINT, totals ARRAY<BIGINT>"
        )
        .select("group", "n", F.posexplode("totals").alias("place", "total"))
        .groupBy("group", "place")
        .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
    )


def input_drift(
    examples: DataFrame, image_feed: DataFrame, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare each day's valid feed images with the valid training examples, after deduplication.

    ``gray_distance`` is the total variation distance between their grayscale distributions, and
    ``mean_image_distance`` the Euclidean distance between their mean scaled images. Both are null
    if there are no training examples.
    """
    valid_images = filter_valid_images(
        deduplicate_by_key(image_feed, ["message_id"]), spec
    )
    daily_means = _compute_group_means(
        valid_images, F.unix_date(utc_date("sent_at")), spec.n_pixels
    )
    train_means = _compute_group_means(
        clean_examples(examples, TRAIN, spec), F.lit(0), spec.n_pixels
    )
    # Safe to broadcast: one row per pixel and per histogram bin, regardless of dataset size.
    baseline = F.broadcast(
        train_means.selectExpr("place", "n AS n_baseline", "mean AS usual")
    )
    diff = F.col("mean") - F.col("usual")
    is_pixel = F.col("place") < spec.n_pixels
    return (
        daily_means.join(baseline, "place", "left")
        .groupBy(F.date_from_unix_date(F.col("group").cast("int")).alias("sent_day"))
        .agg(
            F.max("n").alias("n_images"),
            F.coalesce(F.max("n_baseline"), F.lit(0)).alias("n_baseline"),
            (F.sum(F.when(~is_pixel, F.abs(diff))) / (2 * spec.n_pixels)).alias(
                "gray_distance"
            ),
            F.sqrt(F.sum(F.when(is_pixel, scale_pixel(diff) ** 2))).alias(
                "mean_image_distance"
            ),
        )
    )
