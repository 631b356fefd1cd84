"""Resumable backfill that scores all saved test data with every model."""

import math
from collections.abc import Mapping
from itertools import batched, product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pixelloom.cluster import materialize
from pixelloom.errors import InvalidModelError
from pixelloom.network import Network
from pixelloom.operators.scoring import score_with_models
from pixelloom.schemas import SCALED_FEATURES
from pixelloom.sources.folders import join_path
from pixelloom.sources.tables import AppendTable, SnapshotTable, small_table

PREDICTIONS_SCHEMA = "model_file STRING, data_path STRING, pos BIGINT, label INT, prediction INT, confidence DOUBLE"
_PLAN_SCHEMA = (
    "number INT, first_file STRING, last_file STRING, model_files ARRAY<STRING>"
)
_FILE_PATH_COLUMN = "_metadata.file_path"


class Backfill:
    """Backfill ``output/predictions`` from saved examples read from a file source.

    The first run splits the work into parts, each a range of input files and a subset of models,
    and saves that plan. Part ``n`` is commit ``n`` of the predictions table, so completed commits
    act as checkpoints, and partial writes from an interrupted run are not visible to readers.
    """

    def __init__(
        self,
        saved_examples: DataFrame,
        networks: Mapping[str, Network],
        output: str,
        files_per_part: int = 5000,
        models_per_part: int = 5,
    ):
        self._saved = saved_examples
        self._networks = networks
        self._files_per_part = files_per_part
        self._models_per_part = models_per_part
        spark = saved_examples.sparkSession
        self._plan = SnapshotTable(spark, join_path(output, "plan"), _PLAN_SCHEMA)
        self.predictions = AppendTable(
            spark, join_path(output, "predictions"), PREDICTIONS_SCHEMA
        )

    def run(self, max_parts: int | None = None) -> int:
        """Process pending parts, up to ``max_parts`` if given, and return the number remaining."""
        pending_parts = [
            part for part in self._parts() if not self.predictions.has(part.number)
        ]
        parts_to_run = pending_parts[:max_parts]
        for part in parts_to_run:
            examples = self._saved.filter(
                F.col(_FILE_PATH_COLUMN).between(part.first_file, part.last_file)
            )
            networks = {name: self._networks[name] for name in part.model_files}
            self.predictions.commit(
                score_with_models(examples, networks, SCALED_FEATURES), part.number
            )
        return len(pending_parts) - len(parts_to_run)

    def _parts(self) -> list[Row]:
        if not self._plan.exists():
            self._plan.commit(self._divide_work())
        parts = sorted(self._plan.read().collect())
        planned_models = {name for part in parts for name in part.model_files}
        if parts and planned_models != set(self._networks):
            raise InvalidModelError(
                f"this backfill was started with the models {sorted(planned_models)}"
            )
        return parts

    def _divide_work(self) -> DataFrame:
        files = materialize(
            self._saved.select(F.col(_FILE_PATH_COLUMN).alias("file")).distinct()
        )
        n_ranges = max(1, math.ceil(files.count() / self._files_per_part))
        partitioned_files = files.repartitionByRange(n_ranges, "file").withColumn(
            "range", F.spark_partition_id()
        )
        bounds = (
            partitioned_files.groupBy("range")
            .agg(F.min("file"), F.max("file"))
            .drop("range")
        )
        file_ranges = sorted(bounds.collect())
        parts = product(file_ranges, batched(self._networks, self._models_per_part))
        rows = [
            (number, *bounds, models) for number, (bounds, models) in enumerate(parts)
        ]
        return small_table(self._saved.sparkSession, rows, _PLAN_SCHEMA).coalesce(1)
