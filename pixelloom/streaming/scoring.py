"""Streaming inference for image messages and prediction requests."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.network import Network
from pixelloom.operators import requests
from pixelloom.operators.dataset import decode_labels
from pixelloom.operators.feeds import validate_images
from pixelloom.operators.scoring import score_validated
from pixelloom.schemas import DEFAULT_SPEC, IMAGE_FEED_SCHEMA, OK, ImageSpec
from pixelloom.sources.tables import (
    AppendTable,
    SnapshotTable,
    content_digest,
    check_or_record_origin,
)
from pixelloom.streaming.job import StreamJob
from pixelloom.streaming.messages import deduplicate_messages

PREDICTIONS_SCHEMA = (
    "message_id BIGINT, split STRING, pos BIGINT, prediction INT, predicted_name STRING,"
    " confidence DOUBLE"
)
ANSWERS_SCHEMA = "run_id BIGINT, pos BIGINT, predicted_name STRING, confidence DOUBLE, actual_name STRING"
UNANSWERED_SCHEMA = "run_id BIGINT, data_path STRING, model_file STRING, image_number STRING, status STRING"


class ImageScoring(StreamJob):
    """Appends predicted classes to ``predictions`` and invalid messages to ``quarantine``.

    Images are scored map-side, so deduplication shuffles only the results.
    """

    def __init__(
        self,
        images: DataFrame,
        network: Network,
        class_names: DataFrame,
        output: str,
        horizon: timedelta | None = None,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(images.sparkSession, output)
        self._images = images
        self._network = network
        self._class_names = class_names
        self._horizon, self._spec = horizon, spec
        self.predictions = AppendTable(
            self.spark, self.path("predictions"), PREDICTIONS_SCHEMA
        )
        self.quarantine = AppendTable(
            self.spark, self.path("quarantine"), f"{IMAGE_FEED_SCHEMA}, status STRING"
        )

    def rows(self) -> DataFrame:
        scored = (
            score_validated(validate_images(self._images, self._spec), self._network)
            .withColumn("image", F.when(F.col("status") != OK, F.col("image")))
            .drop("logits", "probability")
        )
        return deduplicate_messages(scored, horizon=self._horizon)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_ok = F.col("status") == OK
        decoded = decode_labels(
            batch.filter(is_ok), self._class_names, predicted_name="prediction"
        )
        self.commit(
            batch_id, {self.predictions: decoded, self.quarantine: batch.filter(~is_ok)}
        )


class RequestScoring(StreamJob):
    """Appends each run's prediction to ``answers``, or its failure reason to ``unanswered``.

    The saved image index and the prediction cache (``verdicts``) persist across restarts, so each
    micro-batch scores only previously unseen image-model combinations. A restart fails if the
    models, saved positions or labels have changed.
    """

    def __init__(
        self,
        runs: DataFrame,
        saved_examples: DataFrame,
        networks: Mapping[str, Network],
        class_names: DataFrame,
        output: str,
        horizon: timedelta | None = None,
    ):
        super().__init__(runs.sparkSession, output)
        self._runs, self._horizon = runs, horizon
        self._networks = networks
        self._class_names = class_names
        model_digests = sorted(
            (name, network.digest) for name, network in networks.items()
        )
        check_or_record_origin(
            self.spark,
            output,
            f"{model_digests} {content_digest(saved_examples.drop('features'))}",
        )
        self._folders = requests.SavedFolders.index(saved_examples, self._keep_once)
        self.verdicts = AppendTable(
            self.spark, self.path("verdicts"), requests.VERDICTS
        )
        self.answers = AppendTable(self.spark, self.path("answers"), ANSWERS_SCHEMA)
        self.unanswered = AppendTable(
            self.spark, self.path("unanswered"), UNANSWERED_SCHEMA
        )

    def _keep_once(self, df: DataFrame, table_name: str) -> DataFrame:
        return SnapshotTable(self.spark, self.path(table_name), df.schema).commit(df, 0)

    def rows(self) -> DataFrame:
        runs = self._runs.select("run_id", *requests.ARGUMENTS, "arrived_at")
        return deduplicate_messages(runs, "run_id", self._horizon)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        resolved = requests.validate_models(
            self._folders.resolve(batch), list(self._networks)
        )
        scoring_inputs = requests.distinct_scoring_inputs(resolved)
        unscored = scoring_inputs.join(
            self.verdicts.read(), scoring_inputs.columns, "left_anti"
        )
        if not unscored.isEmpty():
            self.verdicts.commit(
                self._folders.verdicts(unscored, self._networks), batch_id
            )
        runs = requests.join_predictions(resolved, self.verdicts.read())
        is_ok = F.col("status") == OK
        decoded = decode_labels(
            runs.filter(is_ok),
            self._class_names,
            predicted_name="prediction",
            actual_name="label",
        )
        self.commit(
            batch_id, {self.answers: decoded, self.unanswered: runs.filter(~is_ok)}
        )
