"""Streaming jobs that monitor image data quality, prediction drift and model accuracy."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.functions.times import utc_date
from pixelloom.network import Network
from pixelloom.operators.dataset import decode_labels
from pixelloom.operators.feeds import (
    validate_images,
    message_version,
    filter_valid_images,
    filter_valid_labels,
)
from pixelloom.operators.joins import broadcast_if_small
from pixelloom.operators.metrics import confusion_matrix
from pixelloom.operators.scoring import score, score_validated
from pixelloom.schemas import (
    DEFAULT_SPEC,
    EXAMPLE_KEY,
    IMAGE_FEED_SCHEMA,
    OK,
    RAW_PIXELS,
    ImageSpec,
)
from pixelloom.sources.tables import AppendTable, SnapshotTable, UpsertTable
from pixelloom.streaming.job import StreamJob
from pixelloom.streaming.messages import (
    MAX_LATENESS,
    TYPICAL_DEDUP_HORIZON,
    deduplicate_messages,
    is_late,
)

PROFILE_SCHEMA = (
    "split STRING, sent_day DATE, n_messages BIGINT, n_images BIGINT, n_usable BIGINT,"
    " min_pixel INT, max_pixel INT"
)
WINDOWS_SCHEMA = (
    "window_start TIMESTAMP, prediction INT, n_images BIGINT, mean_confidence DOUBLE"
)
OUTCOMES_SCHEMA = "split STRING, pos BIGINT, sent_day DATE, prediction INT, label INT"
DAILY_ACCURACY_SCHEMA = "sent_day DATE, n_images BIGINT, n_labeled BIGINT, n_correct BIGINT, accuracy DOUBLE"
CONFUSION_MATRIX_SCHEMA = (
    "label INT, prediction INT, actual_name STRING, predicted_name STRING, n_examples BIGINT,"
    " share_of_label DOUBLE"
)


class DatasetProfile(StreamJob):
    """Maintains message counts and pixel value ranges per split and day in ``profile``."""

    output_mode = "update"

    def __init__(
        self,
        images: DataFrame,
        output: str,
        horizon: timedelta | None = None,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(images.sparkSession, output)
        self._images = images
        self._horizon = horizon
        self._spec = spec
        self.profile = UpsertTable(
            self.spark, self.path("profile"), PROFILE_SCHEMA, ["split", "sent_day"]
        )

    def rows(self) -> DataFrame:
        image_stats = validate_images(self._images, self._spec).select(
            "message_id",
            "arrived_at",
            "split",
            utc_date("sent_at").alias("sent_day"),
            F.col("image").isNotNull().alias("has_image"),
            (F.col("status") == OK).alias("usable"),
            F.array_min("pixels").cast("int").alias("min_pixel"),
            F.array_max("pixels").cast("int").alias("max_pixel"),
        )
        return (
            deduplicate_messages(image_stats, horizon=self._horizon)
            .groupBy(self.profile.key)
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if("has_image").alias("n_images"),
                F.count_if("usable").alias("n_usable"),
                F.min("min_pixel").alias("min_pixel"),
                F.max("max_pixel").alias("max_pixel"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.profile.commit(batch, batch_id)


class PredictionDistribution(StreamJob):
    """Maintains prediction counts and mean confidence per class and sliding window in ``windows``.

    A window is written on its first message and upserted by later micro-batches, so drift is
    visible immediately. Window state lives only in the table, so any sender clock skew is
    tolerated. Late messages go to ``set_aside``. The feed must be in arrival order to within
    ``horizon``.
    """

    def __init__(
        self,
        images: DataFrame,
        network: Network,
        output: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        max_lateness: timedelta = MAX_LATENESS,
        horizon: timedelta | None = TYPICAL_DEDUP_HORIZON,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(images.sparkSession, output)
        self._images = validate_images(images, spec)
        self._network = network
        self._horizon = horizon
        self._window = F.window("sent_at", window_duration, slide_duration)
        self._is_late = is_late(max_lateness)
        self.windows = UpsertTable(
            self.spark,
            self.path("windows"),
            WINDOWS_SCHEMA,
            ["window_start", "prediction"],
        )
        self.set_aside = AppendTable(
            self.spark, self.path("set_aside"), f"{IMAGE_FEED_SCHEMA}, reason STRING"
        )

    def rows(self) -> DataFrame:
        status = F.when(self._is_late, "late").otherwise(F.col("status"))
        valid_or_late = self._images.withColumn("status", status).filter(
            F.col("status").isin(OK, "late")
        )
        scored = score_validated(valid_or_late, self._network).drop(
            "logits", "probability"
        )
        pruned = scored.withColumn("image", F.when(self._is_late, F.col("image")))
        return deduplicate_messages(pruned, horizon=self._horizon)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = self.windows.key
        count = F.col("n_images")
        batch_stats = (
            batch.filter(~self._is_late)
            .groupBy(self._window, "prediction")
            .agg(
                F.count("*").alias("n_images"),
                F.avg("confidence").alias("mean_confidence"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
        combined = self.windows.read(
            before=batch_id, keys=batch_stats.select(key_cols)
        ).unionByName(batch_stats)
        weighted_mean = F.sum(count * F.col("mean_confidence")) / F.sum(count)
        windows = combined.groupBy(key_cols).agg(
            F.sum(count).alias("n_images"), weighted_mean.alias("mean_confidence")
        )
        late_messages = batch.filter(self._is_late).withColumnRenamed(
            "status", "reason"
        )
        self.commit(batch_id, {self.windows: windows, self.set_aside: late_messages})


class _OutcomeCounts(StreamJob):
    """Base class for counts that are updated incrementally as images and labels arrive.

    Each example is counted using its latest image and label. ``outcomes`` stores its last
    contribution, which a micro-batch retracts before adding the new one, avoiding a full
    recompute. Duplicates do not affect a max aggregate, so no deduplication state is needed.
    """

    output_mode = "update"

    def __init__(
        self,
        images: DataFrame,
        labels: DataFrame,
        network: Network,
        output: str,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(images.sparkSession, output)
        self._scored = score(filter_valid_images(images, spec), network, RAW_PIXELS)
        self._labels = filter_valid_labels(labels, spec)
        self.outcomes = UpsertTable(
            self.spark, self.path("outcomes"), OUTCOMES_SCHEMA, EXAMPLE_KEY
        )

    def rows(self) -> DataFrame:
        version = message_version().alias("version")
        images = self._scored.select(
            *EXAMPLE_KEY, F.struct(version, "prediction").alias("image")
        )
        labels = self._labels.select(
            *EXAMPLE_KEY, F.struct(version, "label").alias("label")
        )
        latest = (
            images.unionByName(labels, allowMissingColumns=True)
            .groupBy(EXAMPLE_KEY)
            .agg(F.max("image").alias("image"), F.max("label").alias("label"))
        )
        return latest.filter(F.col("image").isNotNull()).select(
            *EXAMPLE_KEY,
            utc_date("image.version.sent_at").alias("sent_day"),
            "image.prediction",
            "label.label",
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's outcomes with ``weight`` 1 and the outcomes they supersede with -1."""
        updated_keys = broadcast_if_small(batch.select(EXAMPLE_KEY))
        retractions = self.outcomes.read(before=batch_id, keys=updated_keys).withColumn(
            "weight", F.lit(-1)
        )
        return batch.withColumn("weight", F.lit(1)).unionByName(retractions)


class DailyAccuracy(_OutcomeCounts):
    """Maintains daily model accuracy in ``days``, updating earlier days as labels arrive."""

    @cached_property
    def days(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path("days"), DAILY_ACCURACY_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = self.changes(batch, batch_id).selectExpr(
            "sent_day",
            "weight AS n_images",
            "if(label IS NULL, 0, weight) AS n_labeled",
            "if(label = prediction, weight, 0) AS n_correct",
        )
        count_cols = ["n_images", "n_labeled", "n_correct"]
        daily_accuracy = (
            self.days.read_before(batch_id)
            .select("sent_day", *count_cols)
            .union(deltas)
            .groupBy("sent_day")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .filter(F.col("n_images") > 0)
            .withColumn("accuracy", F.try_divide("n_correct", "n_labeled"))
        )
        self.commit(batch_id, {self.outcomes: batch, self.days: daily_accuracy})


class ConfusionCounts(_OutcomeCounts):
    """Maintains the confusion matrix of labeled examples in ``matrix``, including zero counts."""

    def __init__(
        self,
        images: DataFrame,
        labels: DataFrame,
        network: Network,
        class_names: DataFrame,
        output: str,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(images, labels, network, output, spec)
        self._class_names = class_names
        self._n_classes = spec.n_classes
        self.matrix = SnapshotTable(
            self.spark, self.path("matrix"), CONFUSION_MATRIX_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = self.changes(batch, batch_id).dropna(subset="label")
        prior_counts = self.matrix.read_before(batch_id).select(
            "label", "prediction", "n_examples"
        )
        counts = prior_counts.union(deltas.select("label", "prediction", "weight"))
        self.commit(batch_id, {self.outcomes: batch, self.matrix: self._cells(counts)})

    def current(self) -> DataFrame:
        """Return the current confusion matrix, which is all zeros before the first micro-batch."""
        snapshot = self.matrix.read_before()
        return snapshot if self.matrix.exists() else self._cells(snapshot)

    def _cells(self, counts: DataFrame) -> DataFrame:
        cells = confusion_matrix(counts, self._n_classes, weight=F.col("n_examples"))
        column_mapping = {"actual_name": "label", "predicted_name": "prediction"}
        return decode_labels(cells, self._class_names, **column_mapping).select(
            self.matrix.schema.names
        )
