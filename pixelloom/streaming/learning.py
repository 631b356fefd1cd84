"""Online model training on a stream of labeled images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import run_concurrently, temporary_folder
from pixelloom.errors import NoTrainingDataError
from pixelloom.network import Network
from pixelloom.operators.dataset import select_split
from pixelloom.operators.feeds import (
    VERSION_TYPE,
    message_version,
    filter_valid_images,
    filter_valid_labels,
)
from pixelloom.operators.joins import join_sparse
from pixelloom.schemas import DEFAULT_SPEC, TRAIN, ImageSpec
from pixelloom.sources.models import save_model
from pixelloom.sources.tables import AppendTable, StateTable
from pixelloom.streaming.job import StreamJob
from pixelloom.training.blocks import Encoding, TrainingSet
from pixelloom.training.epochs import Learner, Metrics, TrainingSettings, train_learners
from pixelloom.training.state import TrainingLog

PENDING_IMAGE_INDEX_SCHEMA = f"pos BIGINT, version {VERSION_TYPE}, batch BIGINT"
BUFFERED_IMAGES_SCHEMA = f"pos BIGINT, version {VERSION_TYPE}, pixels ARRAY<SMALLINT>"
# Micro-batches are small and the model is pretrained, so use smaller updates than from scratch.
ONLINE_SETTINGS = TrainingSettings(epochs=2, batch_size=32, learning_rate=0.001)


class OnlineTraining(StreamJob):
    """Trains on each image in the train split as soon as its example has a label.

    The state store holds each example's latest label and emits it on every message for the
    example. An image that arrives before its label is written once to ``parked`` and indexed in
    ``waiting``. Each micro-batch trains on its new examples for ``settings.epochs`` epochs. The
    learner is then checkpointed by batch ID, which makes retries idempotent, and the model is
    published as ``model_file`` under ``output``.
    """

    output_mode = "update"

    def __init__(
        self,
        images: DataFrame,
        labels: DataFrame,
        start: Network,
        output: str,
        model_file: str,
        settings: TrainingSettings = ONLINE_SETTINGS,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(images.sparkSession, output)
        self._images = select_split(images, TRAIN)
        self._spec = spec
        self._labels = filter_valid_labels(select_split(labels, TRAIN), spec)
        self._first = Learner.start_from(start, settings)
        self._model_file = model_file
        self.log = TrainingLog(self.spark, self.path("batches"))
        self.waiting = StateTable(
            self.spark, self.path("waiting"), PENDING_IMAGE_INDEX_SCHEMA
        )
        self.parked = AppendTable(
            self.spark, self.path("parked"), BUFFERED_IMAGES_SCHEMA
        )
        self.learned = AppendTable(
            self.spark, self.path("learned"), "pos BIGINT, label INT"
        )

    def model(self) -> Network:
        """Return the model as of the last completed micro-batch."""
        return self.log.restore(self.log.last_number(), self._first)[0].model

    def rows(self) -> DataFrame:
        version = message_version().alias("version")
        latest_labels = (
            self._labels.select("pos", version, "label")
            .unionByName(self._images.select("pos"), allowMissingColumns=True)
            .groupBy("pos")
            .agg(F.max_by("label", "version").alias("label"))
        )
        images = filter_valid_images(self._images, self._spec).select(
            "pos", version, "pixels"
        )
        return images.unionByName(latest_labels, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        images = batch.filter(F.col("version").isNotNull()).select(
            self.parked.schema.names
        )
        examples = (
            images.select(
                "pos", "version", F.lit(batch_id).cast("bigint").alias("batch")
            )
            .union(self.waiting.read_before(batch_id))
            .groupBy("pos")
            .agg(
                F.max(F.struct("version", (-F.col("batch")).alias("age"))).alias(
                    "latest"
                )
            )
            .select("pos", "latest.version", (-F.col("latest.age")).alias("batch"))
            .join(
                batch.filter(F.col("label").isNotNull()).select("pos", "label"),
                "pos",
                "left",
            )
            .persist()
        )
        is_new = F.col("batch") == batch_id
        join_keys = ["pos", "version"]
        labeled = examples.filter("label IS NOT NULL")
        pending = examples.filter("label IS NULL")
        prior_batches = labeled.filter(~is_new).select("batch").distinct().collect()
        available_images = images.union(
            self.parked.read(row.batch for row in prior_batches)
        )
        train_examples = join_sparse(available_images, labeled, join_keys, "inner")
        outputs = {
            self.learned: labeled,
            self.waiting: pending,
            self.parked: images.join(pending.filter(is_new), join_keys, "left_semi"),
        }
        try:
            run_concurrently(
                self.spark,
                lambda: self.commit(batch_id, outputs),
                lambda: self._learn(train_examples, batch_id),
            )
        finally:
            examples.unpersist()

    def _learn(self, examples: DataFrame, batch_id: int) -> None:
        checkpoint_id = self.log.last_number(before=batch_id + 1)
        learner, _ = self.log.restore(checkpoint_id, self._first)
        if checkpoint_id != batch_id:
            learner, metrics = self._train(learner, examples)
            self.log.save(batch_id, learner, metrics)
        save_model(self.spark, learner.model, self.output, self._model_file)

    def _train(self, learner: Learner, examples: DataFrame) -> tuple[Learner, Metrics]:
        settings = learner.settings
        encoding = Encoding.of_images(self._spec)
        with temporary_folder(self.spark, "training-blocks") as folder:
            try:
                training_set = TrainingSet.write(
                    examples, folder, encoding, n_shards=settings.n_shards
                )
            except NoTrainingDataError:
                return learner, Metrics(0, None, None)
            [learner], [history] = train_learners(
                training_set, [learner], settings.epochs
            )
        return learner, history[-1]
