"""Image scaling, flattening and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelloom.schemas import DEFAULT_SPEC, MAX_PIXEL, OK, ImageSpec


def scale_pixel(pixel: Column) -> Column:
    """Scale a raw pixel to [0, 1] using a fixed divisor, regardless of the image's own range."""
    return pixel / float(MAX_PIXEL)


def scale_pixels(pixels: Column) -> Column:
    """Scale an array of raw pixels to doubles in [0, 1]."""
    return F.transform(pixels, scale_pixel)


def has_null(values: Column) -> Column:
    """Check whether an integer array contains a null, avoiding an interpreted per-element lambda.

    ``array_contains`` returns null when there is no match and the array contains a null. In the
    rare case that the array contains the sentinel value, sorting moves any null to the front.
    """
    has_sentinel = F.array_contains(values, F.lit(-1).cast("smallint"))
    return F.when(~has_sentinel, False).otherwise(
        F.get(F.sort_array(values), 0).isNull()
    )


def is_rectangle(image: Column) -> Column:
    """Check whether a nested image is non-empty and all its rows have the same nonzero length."""
    width = F.array_size(F.get(image, 0))
    same_width = F.forall(image, lambda row: F.array_size(row) == width)
    return F.coalesce((width > 0) & same_width, F.lit(False))


def nested_shape(image: Column) -> Column:
    """Return the height and width of a nested image, or null if it is not rectangular."""
    return F.when(
        is_rectangle(image), F.array(F.array_size(image), F.array_size(F.get(image, 0)))
    )


def flatten_image(image: Column) -> Column:
    """Flatten a nested image in row-major order, skipping null rows."""
    return F.flatten(F.array_compact(image))


def nesting_status(image: Column) -> Column:
    """Return the first reason a nested image of any size cannot be flattened, or ``ok``."""
    return (
        F.when(image.isNull() | (F.array_size(image) == 0), "missing")
        .when(~is_rectangle(image), "ragged")
        .when(has_null(F.flatten(image)), "null_pixel")
        .otherwise(OK)
    )


def image_status(
    shape: Column, pixels: Column, spec: ImageSpec = DEFAULT_SPEC
) -> Column:
    """Validate a flat image against the model's input spec; return the first failure or ``ok``."""
    return (
        F.when(pixels.isNull(), "no_image")
        .when(~shape.eqNullSafe(F.lit([spec.height, spec.width])), "bad_shape")
        .when(F.array_size(pixels) != spec.n_pixels, "bad_length")
        .when(has_null(pixels), "null_pixel")
        .when(
            (F.array_min(pixels) < 0) | (F.array_max(pixels) > MAX_PIXEL), "bad_pixel"
        )
        .otherwise(OK)
    )


def is_valid_label(label: Column, spec: ImageSpec = DEFAULT_SPEC) -> Column:
    return label.between(0, spec.n_classes - 1)


def label_status(label: Column, spec: ImageSpec = DEFAULT_SPEC) -> Column:
    """Return the reason a label is invalid for training, or ``ok``."""
    return (
        F.when(label.isNull(), "no_label")
        .when(~is_valid_label(label, spec), "bad_label")
        .otherwise(OK)
    )


def _is_known_shape(shape: Column) -> Column:
    return (F.array_size(shape) > 0) & ~has_null(shape)


def image_size(shape: Column) -> Column:
    """Format a shape as a string such as ``28x28``; null if it is null, empty or has a null."""
    return F.when(
        _is_known_shape(shape), F.array_join(shape.cast("array<string>"), "x")
    )


def matches_shape(shape: Column, pixels: Column) -> Column:
    """Check whether the pixel count matches the shape, using doubles to avoid integer overflow."""
    expected_size = F.aggregate(shape, F.lit(1.0), lambda acc, dim: acc * dim)
    return _is_known_shape(shape) & (F.array_size(pixels) == expected_size)
