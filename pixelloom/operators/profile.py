"""Data profiling for stored datasets before training."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelloom.cluster import materialize
from pixelloom.functions.images import matches_shape, image_size, scale_pixel
from pixelloom.functions.matrices import chunk_slices, to_list_array, to_matrix
from pixelloom.operators.dataset import (
    decode_labels,
    deduplicate_examples,
    filter_valid_examples,
)
from pixelloom.operators.ordering import first_examples, number_rows
from pixelloom.operators.repeats import deduplicate_by_key
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, MAX_PIXEL, ImageSpec


def _describe(examples: DataFrame, **exprs: Column) -> DataFrame:
    """Evaluate the named expressions for each distinct example, projecting before the shuffle."""
    aliased_cols = [expr.alias(name) for name, expr in exprs.items()]
    return deduplicate_examples(examples.select(*EXAMPLE_KEY, *aliased_cols))


def _pixel_min_max() -> dict[str, Column]:
    return {
        "min_pixel": F.array_min("pixels").cast("int"),
        "max_pixel": F.array_max("pixels").cast("int"),
    }


def _with_scaled_min_max(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"{bound}_scaled": scale_pixel(F.col(f"{bound}_pixel"))
            for bound in ("min", "max")
        }
    )


def _grid_coordinates(index_col: str, width: int, prefix: str) -> list[Column]:
    """Convert a zero-based, row-major index to row and column coordinates."""
    return [
        F.floor(F.col(index_col) / width).cast("int").alias(f"{prefix}_row"),
        (F.col(index_col) % width).alias(f"{prefix}_col"),
    ]


def count_images(examples: DataFrame) -> DataFrame:
    """Count the distinct examples with non-null pixels in each split."""
    metadata = _describe(examples, has_image=F.col("pixels").isNotNull())
    return metadata.groupBy("split").agg(F.count_if("has_image").alias("n_images"))


def count_labels(examples: DataFrame) -> DataFrame:
    """Count the distinct labeled examples in each split."""
    metadata = _describe(examples, label=F.col("label"))
    return metadata.groupBy("split").agg(F.count("label").alias("n_labels"))


def image_shapes(examples: DataFrame) -> DataFrame:
    """Count images per split and declared size, and how many match their declared shape."""
    shape = F.col("shape")
    metadata = _describe(
        examples,
        image_size=F.coalesce(image_size(shape), F.lit("unknown")),
        complete=matches_shape(shape, F.col("pixels")),
    )
    return metadata.groupBy("split", "image_size").agg(
        F.count("*").alias("n_examples"), F.count_if("complete").alias("n_complete")
    )


def pixel_range(examples: DataFrame) -> DataFrame:
    """Return each image's raw and scaled min/max, and whether they are in range for scaling."""
    in_range = (F.col("min_pixel") >= 0) & (F.col("max_pixel") <= MAX_PIXEL)
    metadata = _describe(examples, **_pixel_min_max())
    return _with_scaled_min_max(metadata).withColumn("in_range", in_range)


def distinct_labels(examples: DataFrame, class_names: DataFrame) -> DataFrame:
    """Return each distinct label with its ascending rank (``place``), name, count and share."""
    labeled = _describe(
        examples.filter(F.col("label").isNotNull()), label=F.col("label")
    )
    counts = materialize(labeled.groupBy("label").agg(F.count("*").alias("n_examples")))
    total = counts.agg(F.sum("n_examples")).scalar()
    decoded = decode_labels(
        number_rows(counts, [], "label", "index"), class_names, name="label"
    )
    return decoded.select(
        "label",
        (F.col("index") + 1).cast("int").alias("place"),
        F.col("name").alias("class_name"),
        "n_examples",
        (F.col("n_examples") / total).alias("share"),
    )


def zip_class_names(
    split_df: DataFrame, class_names: DataFrame, spec: ImageSpec = DEFAULT_SPEC
) -> DataFrame:
    """Pair class name ``i`` with the stored label of example ``i`` in a single split."""
    head_df = first_examples(split_df.select("pos", "label"), spec.n_classes)
    return decode_labels(head_df, class_names, class_name="place").select(
        F.col("place").alias("class_index"),
        "class_name",
        "pos",
        F.col("label").alias("example_label"),
    )


def preview_examples(
    split_df: DataFrame,
    class_names: DataFrame,
    grid_size: int = 5,
    spec: ImageSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Lay out a split's first valid images in a labeled square grid, one row per scaled pixel."""
    head_df = first_examples(
        split_df, grid_size * grid_size, filter_valid_examples(split_df, spec=spec)
    )
    pixels_df = decode_labels(head_df, class_names, class_name="label").select(
        "pos", "place", "class_name", F.posexplode("pixels").alias("index", "pixel")
    )
    return pixels_df.select(
        "pos",
        *_grid_coordinates("index", spec.width, "pixel"),
        *_grid_coordinates("place", grid_size, "grid"),
        "class_name",
        scale_pixel(F.col("pixel")).alias("intensity"),
    )


def profile_splits(examples: DataFrame, class_names: DataFrame) -> DataFrame:
    """Compute each split's counts, label stats, most common size and pixel range in one scan."""
    metadata = _describe(
        examples,
        label=F.col("label"),
        size=image_size(F.col("shape")),
        has_image=F.col("pixels").isNotNull(),
        **_pixel_min_max(),
    )
    min_max_aggs = [
        F.min("min_pixel").alias("min_pixel"),
        F.max("max_pixel").alias("max_pixel"),
    ]
    group_stats = metadata.groupBy("split", "size", "label").agg(
        F.count("*").alias("n"),
        F.count_if("has_image").alias("n_images"),
        *min_max_aggs,
    )
    group_stats = decode_labels(
        group_stats, class_names, class_name="label"
    ).withColumn("n_of_size", F.sum("n").over(Window.partitionBy("split", "size")))
    has_label = F.col("label").isNotNull()
    is_unknown = F.col("class_name").isNull()
    size_sort_key = F.when(
        F.col("size").isNotNull(), F.struct(-F.col("n_of_size"), "size")
    )
    split_stats = group_stats.groupBy("split").agg(
        F.sum("n").alias("n_examples"),
        F.sum("n_images").alias("n_images"),
        F.sum(F.when(has_label, F.col("n")).otherwise(0)).alias("n_labels"),
        F.count_distinct("label").alias("n_distinct_labels"),
        F.sum(F.when(has_label & is_unknown, F.col("n")).otherwise(0)).alias(
            "n_unknown_labels"
        ),
        F.min_by("size", size_sort_key).alias("image_size"),
        *min_max_aggs,
    )
    return _with_scaled_min_max(split_stats)


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in pc.unique(batch["split"]).to_pylist():
            images = batch["pixels"].filter(pc.equal(batch["split"], split))
            values, counts = pc.value_counts(images.flatten().drop_null()).flatten()
            splits = pa.repeat(split, len(values))
            yield pa.record_batch({"split": splits, "pixel": values, "n": counts})


def pixel_histogram(examples: DataFrame) -> DataFrame:
    """Compute the count and cumulative share of each raw pixel value per split.

    Values are pre-aggregated within each Arrow batch, so pixels are never exploded into rows.
    Each window partition then has at most 65,536 rows, one per possible pixel value.
    """
    counts = (
        deduplicate_by_key(examples, EXAMPLE_KEY)
        .select("split", "pixels")
        .mapInArrow(_count_values, "split STRING, pixel SMALLINT, n BIGINT")
        .groupBy("split", F.col("pixel").cast("int").alias("pixel"))
        .agg(F.sum("n").alias("n_pixels"))
    )
    window = Window.partitionBy("split")
    share = F.sum("n_pixels").over(window.orderBy("pixel")) / F.sum("n_pixels").over(
        window
    )
    return counts.withColumn("cumulative_share", share)


def class_mean_images(clean_df: DataFrame, spec: ImageSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute the mean and population standard deviation of each scaled pixel, per label.

    Expects clean examples. Tasks sum raw values and their squares as integers, so the result is
    independent of partitioning and constant values have a standard deviation of exactly 0.
    """
    n_classes = spec.n_classes
    n_pixels = spec.n_pixels

    def sum_pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_classes, np.int64)
        sums, squares = np.zeros((2, n_classes, n_pixels), np.int64)
        for batch in batches:
            images = to_matrix(batch["pixels"], n_pixels)
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                class_images = images[labels == label]
                counts[label] += len(class_images)
                for chunk in chunk_slices(*class_images.shape):
                    values = class_images[chunk].astype(np.int64)
                    sums[label] += values.sum(axis=0)
                    squares[label] += np.einsum("ij,ij->j", values, values)
        seen = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            [
                seen,
                counts[seen],
                to_list_array(sums[seen]),
                to_list_array(squares[seen]),
            ],
            ["label", "n", "sums", "squares"],
        )

    totals = (
        clean_df.select("label", "pixels")
        .mapInArrow(
            sum_pixels, "label INT, n BIGINT, sums ARRAY<BIGINT>, squares ARRAY<BIGINT>"
        )
        .select(
            "label",
            "n",
            F.posexplode(F.arrays_zip("sums", "squares")).alias("index", "pixel"),
        )
        .groupBy("label", "index")
        .agg(
            F.sum("n").alias("n_examples"),
            F.sum("pixel.sums").alias("total"),
            F.sum("pixel.squares").alias("squares"),
        )
    )
    n, total, squares = (
        F.col(name).cast("decimal(19,0)") for name in totals.columns[2:]
    )
    n_times_stddev = F.sqrt((n * squares - total * total).cast("double"))
    return totals.select(
        "label",
        *_grid_coordinates("index", spec.width, "pixel"),
        "n_examples",
        scale_pixel(F.col("total") / F.col("n_examples")).alias("mean_intensity"),
        scale_pixel(n_times_stddev / F.col("n_examples")).alias("std_intensity"),
    )
