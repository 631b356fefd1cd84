"""Queries that ingest, validate, save and update data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import run_concurrently, new_scratch_path
from pixelloom.functions.matrices import pixel_checksum, pixel_sum, vector_checksum
from pixelloom.operators.dataset import decode_labels
from pixelloom.plans import ingest, maintenance, preparation
from pixelloom.schemas import EXAMPLE_KEY
from pixelloom.sources.catalog import Catalog
from pixelloom.sources.examples import read_examples
from pixelloom.sources.models import load_units, save_units
from pixelloom.sources.shard_files import write_shard_files


def validate_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw shard file before ingestion."""
    output = new_scratch_path(spark, "validate-shard-files")
    validated_df = ingest.validate_shard_files(
        Catalog(spark, data_dir).shard_files, output
    )
    return validated_df.select("file_name", "status", "n_bytes", "declared_count")


def ingest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the shard files in a directory and ingest them as labeled, indexed examples."""
    staging = new_scratch_path(spark, "shard-files")
    write_shard_files(Catalog(spark, data_dir).shard_files, staging)
    return ingest.ingest_images(
        spark, staging, new_scratch_path(spark, "ingest-images")
    ).select(
        *EXAMPLE_KEY,
        F.get("shape", 0).alias("height"),
        F.get("shape", 1).alias("width"),
        "label",
        pixel_sum("pixels").alias("pixel_sum"),
        pixel_checksum("pixels").alias("weighted_sum"),
    )


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and number of copies of each stored example."""
    output = new_scratch_path(spark, "validate-examples")
    valid_df, invalid_df = preparation.validate_examples(
        Catalog(spark, data_dir).examples, output
    )
    return valid_df.union(invalid_df).select(
        *EXAMPLE_KEY, "source_id", "status", "n_copies"
    )


def save_test_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the scaled test examples, reload them as the prediction job does, and summarize each."""
    data_path = new_scratch_path(spark, "save-test-data")
    preparation.save_test_data(Catalog(spark, data_dir).examples, data_path)
    return read_examples(spark, data_path).select(
        "pos",
        "label",
        F.array_size("features").alias("n_features"),
        F.array_min("features").alias("min_feature"),
        F.array_max("features").alias("max_feature"),
        vector_checksum("features").alias("weighted_sum"),
    )


def save_and_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model under its own name, and return one row per unit."""
    data_path = new_scratch_path(spark, "save-and-load-models")
    weights_df = Catalog(spark, data_dir).model_weights

    def save_and_reload(name: str) -> DataFrame:
        save_units(weights_df.filter(F.col("model_file") == name), data_path, name)
        return load_units(spark, data_path, name).withColumn("model_file", F.lit(name))

    model_names = weights_df.select("model_file").distinct().collect()
    model_dfs = run_concurrently(
        spark, *(partial(save_and_reload, name) for [name] in model_names)
    )
    return reduce(DataFrame.unionByName, model_dfs, weights_df.limit(0)).select(
        "model_file",
        "layer",
        "unit",
        "activation",
        F.array_size("weights").alias("n_weights"),
        "bias",
        vector_checksum("weights").alias("weighted_sum"),
    )


def separate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write images and labels to independently readable tables and return the rows of both."""
    output = new_scratch_path(spark, "separate-labels")
    images, labels = preparation.separate_labels(
        Catalog(spark, data_dir).examples, output
    )
    return images.select(
        F.lit("images").alias("kind"),
        *EXAMPLE_KEY,
        F.array_size("pixels").alias("n_pixels"),
    ).unionByName(labels.withColumn("kind", F.lit("labels")), allowMissingColumns=True)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed example's latest image to its latest label, keeping unmatched records."""
    catalog = Catalog(spark, data_dir)
    output = new_scratch_path(spark, "attach-labels")
    matched, unmatched = preparation.attach_labels(
        catalog.image_feed, catalog.label_feed, output
    )
    combined = matched.union(unmatched).select(
        *EXAMPLE_KEY,
        "status",
        "image_message_id",
        F.when(F.col("pixels").isNotNull(), pixel_checksum("pixels")).alias(
            "weighted_sum"
        ),
        "label_message_id",
        "label",
    )
    return decode_labels(combined, catalog.class_names, class_name="label")


def upsert_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored examples after upserting new and updated images and labels."""
    catalog = Catalog(spark, data_dir)
    output = new_scratch_path(spark, "upsert-examples")
    merged = maintenance.upsert_examples(
        catalog.examples, catalog.image_feed, catalog.label_feed, output
    )
    checksum = pixel_checksum("pixels").alias("weighted_sum")
    return merged.select(*EXAMPLE_KEY, "label", "source_id", checksum, "image_change")


def apply_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply label corrections and return an audit log of the changed labels."""
    catalog = Catalog(spark, data_dir)
    output = new_scratch_path(spark, "apply-label-corrections")
    return maintenance.apply_label_corrections(
        catalog.examples, catalog.label_feed, catalog.class_names, output
    )
