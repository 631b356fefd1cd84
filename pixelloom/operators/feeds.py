"""Process feed messages containing new images, replacement images, labels and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.functions.images import (
    flatten_image,
    image_status,
    is_valid_label,
    label_status,
    nested_shape,
    nesting_status,
)
from pixelloom.operators.dataset import with_column_once
from pixelloom.operators.repeats import build_duplicate_key_filter, deduplicate_by_key
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, OK, ImageSpec

VERSION_TYPE = "STRUCT<sent_at: TIMESTAMP, message_id: BIGINT>"


def message_version() -> Column:
    """Return a struct that orders an example's messages by sender timestamp, then message id."""
    return F.struct("sent_at", "message_id")


def is_newer(incoming: str, current: str) -> Column:
    """Check whether the incoming version is newer. Any non-null version is newer than null."""
    return F.col(incoming).isNotNull() & (
        F.col(current).isNull() | (F.col(incoming) > F.col(current))
    )


def validate_images(image_feed: DataFrame, spec: ImageSpec = DEFAULT_SPEC) -> DataFrame:
    """Add flattened ``pixels`` and a ``status``, using the same checks as for stored examples."""
    flattened = with_column_once(image_feed, "pixels", flatten_image(F.col("image")))
    status = image_status(nested_shape(F.col("image")), F.col("pixels"), spec)
    return flattened.withColumn("status", status)


def validate_labels(label_feed: DataFrame, spec: ImageSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``status``: the label's validation error, or ``ok``."""
    return label_feed.withColumn("status", label_status(F.col("label"), spec))


def filter_valid_images(
    image_feed: DataFrame, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return messages with a valid image, replacing ``image`` with flattened ``pixels``."""
    return (
        validate_images(image_feed, spec)
        .filter(F.col("status") == OK)
        .drop("image", "status")
    )


def filter_valid_labels(
    label_feed: DataFrame, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return messages with a valid class label."""
    return label_feed.filter(is_valid_label(F.col("label"), spec))


def _latest_per_example(
    messages: DataFrame, version_col: str, *value_cols: str
) -> DataFrame:
    """Return the latest message for each example.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    """
    payload = F.struct(message_version().alias(version_col), *value_cols)
    latest = messages.groupBy(EXAMPLE_KEY).agg(
        F.max_by(payload, message_version()).alias("latest")
    )
    return latest.select(*EXAMPLE_KEY, "latest.*")


def latest_images(image_feed: DataFrame, spec: ImageSpec = DEFAULT_SPEC) -> DataFrame:
    """Return each example's latest valid image: ``image_version``, ``pixels`` and ``source_id``.

    Only images whose key may be duplicated are sorted and compared; the rest are not shuffled.
    """
    duplicate_filter = build_duplicate_key_filter(image_feed, EXAMPLE_KEY)
    possible_duplicates = filter_valid_images(
        duplicate_filter.matching(image_feed), spec
    )
    latest = _latest_per_example(
        possible_duplicates, "image_version", "pixels", "source_id"
    )
    unique_images = filter_valid_images(duplicate_filter.others(image_feed), spec)
    return latest.union(
        unique_images.withColumn("image_version", message_version())[latest.columns]
    )


def latest_labels(label_feed: DataFrame, spec: ImageSpec = DEFAULT_SPEC) -> DataFrame:
    """Return each example's latest valid label: ``label_version`` and ``label``."""
    return _latest_per_example(
        filter_valid_labels(label_feed, spec), "label_version", "label"
    )


def _deduplicate_images(image_feed: DataFrame) -> DataFrame:
    return deduplicate_by_key(image_feed.select("message_id", "image"), ["message_id"])


def flatten_images(image_feed: DataFrame) -> DataFrame:
    """Return ``status`` per message, with ``shape`` and ``pixels`` for complete rectangular images."""
    image = F.col("image")
    is_ok = F.col("status") == OK
    return (
        _deduplicate_images(image_feed)
        .withColumn("status", nesting_status(image))
        .select(
            "message_id",
            "status",
            F.when(is_ok, nested_shape(image)).alias("shape"),
            F.when(is_ok, flatten_image(image)).alias("pixels"),
        )
    )


def explode_pixels(image_feed: DataFrame) -> DataFrame:
    """Explode each image into one row per non-null pixel, preserving the original coordinates."""
    return (
        _deduplicate_images(image_feed)
        .select("message_id", F.posexplode("image").alias("pixel_row", "values"))
        .select(
            "message_id",
            "pixel_row",
            F.posexplode("values").alias("pixel_col", "pixel"),
        )
        .filter(F.col("pixel").isNotNull())
        .withColumn("pixel", F.col("pixel").cast("int"))
    )
