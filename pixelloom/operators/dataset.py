"""Filter, validate and scale examples, and join images to labels.

Stored examples may contain duplicates. The filters here keep them, so that a caller can first
reduce each image to the few values it needs and shuffle only those in ``deduplicate_examples``.
Use ``clean_examples`` when the deduplicated images themselves are needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.functions.images import (
    image_status,
    is_valid_label,
    label_status,
    scale_pixels,
)
from pixelloom.operators.repeats import deduplicate_by_key
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, OK, ImageSpec

PAIRED = "paired"


def select_split(examples: DataFrame, split: str) -> DataFrame:
    """Return the train or test split, as defined by the source."""
    return examples.filter(F.col("split") == split)


def deduplicate_examples(df: DataFrame) -> DataFrame:
    """Keep one row per split and position. Duplicates are combined map-side, before the shuffle."""
    return df.dropDuplicates(EXAMPLE_KEY)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but prevents Spark from inlining ``value`` into downstream filters.

    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def validate_images(examples: DataFrame, spec: ImageSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``status``: the image's first validation error, or ``ok``.

    The Parquet reader decodes a value again on every access. The slice copies each image out of
    the reader first, which makes the cost of the checks negligible.
    """
    decoded = with_column_once(
        examples, "pixels", F.slice("pixels", 1, F.array_size("pixels"))
    )
    return decoded.withColumn(
        "status", image_status(F.col("shape"), F.col("pixels"), spec)
    )


def check_examples(examples: DataFrame, spec: ImageSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``status``: the first validation error, checking the image then the label, or ``ok``."""
    label_result = F.when(F.col("status") == OK, label_status(F.col("label"), spec))
    return validate_images(examples, spec).withColumn(
        "status", F.coalesce(label_result, "status")
    )


def filter_scorable_examples(
    examples: DataFrame, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return examples whose image is valid model input, regardless of label."""
    return validate_images(examples, spec).filter(F.col("status") == OK).drop("status")


def filter_valid_examples(
    examples: DataFrame, split: str | None = None, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return examples with a valid image and label, optionally restricted to one split."""
    selected = examples if split is None else select_split(examples, split)
    return filter_scorable_examples(
        selected.filter(is_valid_label(F.col("label"), spec)), spec
    )


def clean_examples(
    examples: DataFrame, split: str, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the valid, deduplicated examples of a split, including their images."""
    deduplicated = deduplicate_by_key(select_split(examples, split), EXAMPLE_KEY)
    return filter_valid_examples(deduplicated, spec=spec)


def scale_examples(examples: DataFrame) -> DataFrame:
    """Turn raw ``pixels`` into ``features`` between 0 and 1."""
    return examples.withColumn("features", scale_pixels(F.col("pixels"))).drop("pixels")


def separate_labels(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated examples into image and label tables that ``attach_labels`` can rejoin."""
    deduplicated = deduplicate_by_key(examples, EXAMPLE_KEY)
    images = deduplicated.filter(F.col("pixels").isNotNull()).select(
        *EXAMPLE_KEY, "shape", "pixels"
    )
    labels = deduplicated.filter(F.col("label").isNotNull()).select(
        *EXAMPLE_KEY, "label"
    )
    return images, labels


def attach_labels(
    images: DataFrame, labels: DataFrame, strict: bool = False
) -> DataFrame:
    """Full outer join images and labels. Each must have at most one row per split and position.

    ``status`` is ``paired``, ``no_label`` or ``no_image``. With ``strict``, an unmatched row
    fails the query instead. A shuffle hash join built on the narrow labels avoids sorting images.
    """
    joined = images.withColumn("_image", F.lit(True)).join(
        labels.withColumn("_label", F.lit(True)).hint("shuffle_hash"),
        EXAMPLE_KEY,
        "full",
    )
    error = F.when(F.col("_label").isNull(), "no_label").when(
        F.col("_image").isNull(), "no_image"
    )
    if strict:
        message = F.concat_ws(" ", error, F.lit("for example"), *EXAMPLE_KEY)
        error = F.when(error.isNotNull(), F.raise_error(message))
    return joined.withColumn("status", F.coalesce(error, F.lit(PAIRED))).drop(
        "_image", "_label"
    )


def decode_labels(
    df: DataFrame, class_names: DataFrame, **label_columns: str
) -> DataFrame:
    """Add class names, as in ``decode_labels(df, classes, predicted_name="prediction")``.

    A label that is null or missing from the lookup table gets a null name. Spark broadcasts the
    lookup table once it determines that it is small enough.
    """
    columns = [*df.columns, *label_columns]
    for name_col, label_col in label_columns.items():
        lookup = class_names.select(
            F.col("label").alias(label_col), F.col("class_name").alias(name_col)
        )
        df = df.join(lookup, label_col, "left")
    return df.select(columns)
