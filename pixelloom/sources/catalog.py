"""Catalog of the input tables in a data folder, each read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pixelloom import schemas
from pixelloom.network import Network
from pixelloom.sources.folders import join_path
from pixelloom.sources.models import LazyModelCollection, load_models_by_name
from pixelloom.sources.tables import read_table


@dataclass(frozen=True)
class Catalog:
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, join_path(self.folder, f"{name}.parquet"), schema)

    @property
    def examples(self) -> DataFrame:
        return self._read("examples", schemas.EXAMPLES_SCHEMA)

    @property
    def saved_examples(self) -> DataFrame:
        return self._read("saved_examples", schemas.SAVED_EXAMPLES_SCHEMA)

    @property
    def shard_files(self) -> DataFrame:
        return self._read("shard_files", schemas.SHARD_FILES_SCHEMA)

    @property
    def image_feed(self) -> DataFrame:
        return self._read("image_feed", schemas.IMAGE_FEED_SCHEMA)

    @property
    def label_feed(self) -> DataFrame:
        return self._read("label_feed", schemas.LABEL_FEED_SCHEMA)

    @property
    def run_requests(self) -> DataFrame:
        return self._read("run_requests", schemas.RUN_REQUESTS_SCHEMA)

    @property
    def class_names(self) -> DataFrame:
        return self._read("class_names", schemas.CLASS_NAMES_SCHEMA)

    @property
    def model_weights(self) -> DataFrame:
        return self._read("model_weights", schemas.MODEL_WEIGHTS_SCHEMA)

    @property
    def embeddings(self) -> DataFrame:
        return self._read("embeddings", schemas.EMBEDDINGS_SCHEMA)

    def model(self, name: str) -> Network:
        return self.models(name)[name]

    def models(self, *names: str) -> dict[str, Network]:
        return load_models_by_name(self.model_weights, names)

    def image_models(
        self, spec: schemas.ImageSpec = schemas.DEFAULT_SPEC
    ) -> LazyModelCollection:
        """Return all saved models whose input size matches the image spec."""
        return LazyModelCollection(self.model_weights, spec.n_pixels)
