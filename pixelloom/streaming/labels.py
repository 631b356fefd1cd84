"""Streaming label jobs: track the latest label per example and alert on overdue labels."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.functions.images import is_valid_label
from pixelloom.functions.times import add_duration
from pixelloom.operators.feeds import message_version, filter_valid_labels
from pixelloom.operators.joins import skew_safe_lookup
from pixelloom.schemas import DEFAULT_SPEC, EXAMPLE_KEY, ImageSpec
from pixelloom.sources.tables import AppendTable, StateTable, UpsertTable
from pixelloom.streaming.job import StreamJob
from pixelloom.streaming.messages import deduplicate_messages

LATEST_LABELS_SCHEMA = (
    "split STRING, pos BIGINT, label INT, message_id BIGINT, sent_at TIMESTAMP, n_messages BIGINT,"
    " n_distinct_labels INT"
)
ALERTS_SCHEMA = (
    "message_id BIGINT, split STRING, pos BIGINT, source_id BIGINT, due_at TIMESTAMP"
)


class LatestLabels(StreamJob):
    """Upserts the latest label for each example in a micro-batch into ``labels``.

    State per example is bounded regardless of message volume: one message, a count and a set of
    at most ``n_classes`` labels.
    """

    output_mode = "update"

    def __init__(
        self,
        labels: DataFrame,
        output: str,
        horizon: timedelta | None = None,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(labels.sparkSession, output)
        self._messages = deduplicate_messages(
            filter_valid_labels(labels, spec), horizon=horizon
        )
        self.labels = UpsertTable(
            self.spark, self.path("labels"), LATEST_LABELS_SCHEMA, EXAMPLE_KEY
        )

    def rows(self) -> DataFrame:
        payload = F.struct("label", "message_id", "sent_at")
        return self._messages.groupBy(EXAMPLE_KEY).agg(
            F.max_by(payload, message_version()).alias("latest"),
            F.count("*").alias("n_messages"),
            F.array_size(F.collect_set("label")).alias("n_distinct_labels"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.labels.commit(batch.select("*", "latest.*"), batch_id)


class OverdueLabels(StreamJob):
    """Appends to ``alerts`` each image whose example is unlabeled ``label_timeout`` after arrival.

    The state store tracks when each example was first labeled and emits that time on every message
    for the example. Unlabeled images are buffered in ``waiting``. They become overdue once the
    label feed advances past their due time, so a lagging feed does not trigger false alerts. If
    the label feed stalls, alerts are emitted once the image feed is ``grace`` past the due time.
    """

    output_mode = "update"

    def __init__(
        self,
        images: DataFrame,
        labels: DataFrame,
        output: str,
        label_timeout: timedelta = timedelta(hours=24),
        grace: timedelta = timedelta(hours=24),
        horizon: timedelta | None = None,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(images.sparkSession, output)
        self._images = images.drop("image")
        self._labels = labels
        self._grace = grace
        self._patience = label_timeout
        self._horizon = horizon
        self._spec = spec
        self.alerts = AppendTable(self.spark, self.path("alerts"), ALERTS_SCHEMA)
        self.waiting = StateTable(self.spark, self.path("waiting"), ALERTS_SCHEMA)

    def rows(self) -> DataFrame:
        valid_label_at = F.when(
            is_valid_label(F.col("label"), self._spec), F.col("arrived_at")
        )
        label_times = (
            self._labels.unionByName(
                self._images.select(EXAMPLE_KEY), allowMissingColumns=True
            )
            .groupBy(EXAMPLE_KEY)
            .agg(
                F.min(valid_label_at).alias("labeled_at"),
                F.max("arrived_at").alias("heard_at"),
            )
        )
        new_images = deduplicate_messages(self._images, horizon=self._horizon).select(
            "message_id",
            *EXAMPLE_KEY,
            "source_id",
            add_duration("arrived_at", self._patience).alias("due_at"),
        )
        return new_images.unionByName(label_times, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Micro-batches use even commit IDs, reserving the next odd ID for a flush.
        batch_id *= 2
        new_images = batch.filter(F.col("message_id").isNotNull()).select(
            self.alerts.schema.names
        )
        labeled = batch.filter(F.col("labeled_at").isNotNull()).select(
            *EXAMPLE_KEY, "labeled_at"
        )
        images = self.waiting.read_before(batch_id).unionByName(new_images)
        unlabeled = skew_safe_lookup(
            images, labeled, EXAMPLE_KEY, spread_by="message_id"
        ).filter(F.col("labeled_at").isNull() | (F.col("labeled_at") > F.col("due_at")))
        image_cutoff = add_duration("due_at", -self._patience - self._grace)
        cutoff = batch.agg(
            F.max(F.unix_micros(F.greatest("heard_at", image_cutoff)))
        ).first()[0]
        is_due = F.lit(False) if cutoff is None else F.unix_micros("due_at") < cutoff
        self.commit(
            batch_id,
            {
                self.alerts: unlabeled.filter(is_due),
                self.waiting: unlabeled.filter(~is_due),
            },
        )

    def flush(self) -> None:
        """Treat the feeds as ended and emit an alert for every pending image.

        Call this after the job has caught up and stopped.
        """
        last_commit_id = self.waiting.last_number()
        if last_commit_id is not None and last_commit_id % 2 == 0:
            pending = self.waiting.read()
            self.alerts.commit(pending, last_commit_id + 1)
            self.waiting.commit(pending.limit(0), last_commit_id + 1)
