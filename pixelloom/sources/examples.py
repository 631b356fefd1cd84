"""Read and write the scaled test data that a training run saves for prediction."""

from pyspark.sql import DataFrame, SparkSession

from pixelloom.errors import MissingInputError
from pixelloom.schemas import SCALED_EXAMPLES_SCHEMA
from pixelloom.sources.folders import join_path
from pixelloom.sources.tables import SnapshotTable


def _table(spark: SparkSession, data_path: str) -> SnapshotTable:
    return SnapshotTable(
        spark, join_path(data_path, "test_data"), SCALED_EXAMPLES_SCHEMA
    )


def write_examples(scaled_examples: DataFrame, data_path: str) -> DataFrame:
    """Save scaled images and their labels, replacing any previous snapshot, and read them back."""
    return _table(scaled_examples.sparkSession, data_path).commit(scaled_examples)


def read_examples(spark: SparkSession, data_path: str) -> DataFrame:
    """Read the saved examples. Their ``features`` are already scaled."""
    table = _table(spark, data_path)
    if not table.exists():
        raise MissingInputError(f"there is no saved test data under {data_path}")
    return table.read()
