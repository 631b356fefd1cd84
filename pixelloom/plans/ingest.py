"""Ingest shard files into a table of labeled, indexed examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import materialize, run_concurrently
from pixelloom.operators.ordering import with_running_offsets
from pixelloom.operators.shards import (
    decode_shards,
    inspect_files,
    inspect_unpacked,
    loadable_shards,
    pair_files,
    unpacked_files,
)
from pixelloom.schemas import OK
from pixelloom.sources.folders import join_path
from pixelloom.sources.shard_files import empty_shard_files, read_shard_files
from pixelloom.sources.tables import save_table


def _quarantine_files(validated_files: DataFrame, output: str) -> DataFrame:
    invalid_files = validated_files.filter(F.col("status") != OK)
    reasons = invalid_files.select("file_name", F.col("status").alias("reason"))
    return save_table(reasons, join_path(output, "quarantined_files"))


def _decode_with_positions(
    unpacked: DataFrame, validated_files: DataFrame
) -> DataFrame:
    shards = with_running_offsets(
        loadable_shards(validated_files),
        ["split"],
        "shard",
        F.col("declared_count"),
        "first_pos",
    )
    return decode_shards(unpacked, shards, "first_pos").select(
        "split",
        (F.col("first_pos") + F.col("item_index")).alias("pos"),
        "shape",
        "pixels",
        "label",
        "shard",
        "item_index",
    )


def validate_shard_files(files: DataFrame, output: str) -> DataFrame:
    """Assign each file a ``status`` and record invalid files in ``output/quarantined_files``."""
    validated_files = materialize(pair_files(inspect_files(files)))
    _quarantine_files(validated_files, output)
    return validated_files


def ingest_images(spark: SparkSession, input_folder: str, output: str) -> DataFrame:
    """Load all valid shards into ``output/examples``, partitioned by split, and return that table.

    ``pos`` is a contiguous zero-based index within each split, ordered by shard and then by
    position in the file. It is derived from the header counts, so the images are never sorted.
    Each file is read once. Files from rejected shards are recorded with their rejection reasons in
    ``output/quarantined_files``.
    """
    files = read_shard_files(spark, input_folder).union(
        empty_shard_files(spark, input_folder)
    )
    with unpacked_files(files) as unpacked:
        validated_files = materialize(pair_files(inspect_unpacked(unpacked)))
        examples = _decode_with_positions(unpacked, validated_files)
        saved_examples, _ = run_concurrently(
            spark,
            lambda: save_table(examples, join_path(output, "examples"), ["split"]),
            lambda: _quarantine_files(validated_files, output),
        )
    return saved_examples
