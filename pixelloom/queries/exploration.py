"""Data profiling queries for the stored examples and the image feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import new_scratch_path
from pixelloom.functions.matrices import pixel_checksum, pixel_sum
from pixelloom.operators import dataset, drift, estimates, feeds, profile
from pixelloom.plans import preparation
from pixelloom.schemas import EXAMPLE_KEY, TEST, TRAIN
from pixelloom.sources.catalog import Catalog


def explore_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each split: counts, label domain, image size, and raw and scaled pixel ranges."""
    catalog = Catalog(spark, data_dir)
    output = new_scratch_path(spark, "explore-dataset")
    split_stats, _, _ = preparation.explore_dataset(
        catalog.examples, catalog.class_names, output
    )
    return split_stats


def count_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples with a non-null image in each split."""
    return profile.count_images(Catalog(spark, data_dir).examples)


def count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labeled examples in each split without reading image data."""
    return profile.count_labels(Catalog(spark, data_dir).examples)


def select_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, label and source ID of each deduplicated test example."""
    test_df = dataset.select_split(Catalog(spark, data_dir).examples, TEST)
    return dataset.deduplicate_examples(test_df).select("pos", "label", "source_id")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each example's class name, returning null for missing or unknown labels."""
    catalog = Catalog(spark, data_dir)
    labels = dataset.deduplicate_examples(
        catalog.examples.select(*EXAMPLE_KEY, "label")
    )
    return dataset.decode_labels(labels, catalog.class_names, class_name="label")


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count and value range of each scorable image after scaling."""
    scorable_df = dataset.filter_scorable_examples(Catalog(spark, data_dir).examples)
    feature_stats = dataset.scale_examples(scorable_df).select(
        *EXAMPLE_KEY,
        F.array_size("features").alias("n_features"),
        F.array_min("features").alias("min_feature"),
        F.array_max("features").alias("max_feature"),
    )
    return dataset.deduplicate_examples(feature_stats)


def image_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples per split and declared shape, and how many have a matching pixel count."""
    return profile.image_shapes(Catalog(spark, data_dir).examples)


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct training labels in ascending order, with class names and frequencies."""
    catalog = Catalog(spark, data_dir)
    train_df = dataset.select_split(catalog.examples, TRAIN)
    return profile.distinct_labels(train_df, catalog.class_names)


def zip_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the class names with the labels of the first training examples by position."""
    catalog = Catalog(spark, data_dir)
    train_df = dataset.select_split(catalog.examples, TRAIN)
    return profile.zip_class_names(train_df, catalog.class_names)


def pixel_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's pixel range and whether it lies within [0, 1] after dividing by 255."""
    return profile.pixel_range(Catalog(spark, data_dir).examples)


def preview_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 valid training images, scaled and captioned for a 5x5 plot grid."""
    catalog = Catalog(spark, data_dir)
    train_df = dataset.select_split(catalog.examples, TRAIN)
    return profile.preview_examples(train_df, catalog.class_names)


def class_mean_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-pixel mean and standard deviation of each class's training images."""
    train_df = dataset.clean_examples(Catalog(spark, data_dir).examples, TRAIN)
    return profile.class_mean_images(train_df)


def pixel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of raw grayscale values for each split."""
    return profile.pixel_histogram(Catalog(spark, data_dir).examples)


def approx_brightness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the valid images' pixel sums per split and class."""
    valid_df = dataset.filter_valid_examples(Catalog(spark, data_dir).examples)
    sums_df = valid_df.select(
        *EXAMPLE_KEY, "label", pixel_sum("pixels").alias("brightness")
    )
    return estimates.approx_quantiles(
        dataset.deduplicate_examples(sums_df),
        ["split", "label"],
        "brightness",
        [1, 25, 50, 75, 99],
    )


def flatten_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid feed image in row-major order and return one checksum per message."""
    valid_df = feeds.filter_valid_images(Catalog(spark, data_dir).image_feed)
    checksum = pixel_checksum("pixels").alias("weighted_sum")
    return valid_df.select("message_id", *EXAMPLE_KEY, checksum).dropDuplicates(
        ["message_id"]
    )


def flatten_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed image to row-major comma-separated values, or report why it is invalid."""
    return feeds.flatten_images(Catalog(spark, data_dir).image_feed).select(
        "message_id",
        "status",
        F.get("shape", 0).alias("height"),
        F.get("shape", 1).alias("width"),
        F.array_join(F.col("pixels").cast("array<string>"), ",").alias("flat_pixels"),
    )


def pixel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode feed images into one (row, column, value) record per pixel for heatmaps."""
    return feeds.explode_pixels(Catalog(spark, data_dir).image_feed)


def approx_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of examples and sources in the image feed."""
    return estimates.approx_feed_counts(Catalog(spark, data_dir).image_feed)


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift between feed images and training images to signal when to retrain."""
    catalog = Catalog(spark, data_dir)
    return drift.input_drift(catalog.examples, catalog.image_feed)
