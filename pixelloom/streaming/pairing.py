"""Stream-stream interval join of images and labels."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize
from pixelloom.functions.times import to_micros, micros_between
from pixelloom.operators.feeds import validate_images, validate_labels
from pixelloom.operators.joins import KeyBloomFilter, broadcast_if_small
from pixelloom.schemas import (
    DEFAULT_SPEC,
    EXAMPLE_KEY,
    IMAGE_FEED_SCHEMA,
    OK,
    ImageSpec,
)
from pixelloom.sources.tables import AppendTable, StateTable, small_table
from pixelloom.streaming.job import StreamJob
from pixelloom.streaming.messages import (
    MAX_LATENESS,
    TYPICAL_DEDUP_HORIZON,
    deduplicate_messages,
    is_late,
)

PAIRS = (
    "image_message_id BIGINT, label_message_id BIGINT, split STRING, pos BIGINT, label INT,"
    " delay_micros BIGINT, pixels ARRAY<SMALLINT>"
)
LATE_MESSAGES = f"feed STRING, {IMAGE_FEED_SCHEMA}, label INT, reason STRING"

# Approximate limit on the messages per feed that one task joins for a single example.
MAX_PART_MESSAGES = 10_000

_HELD = (
    "feed STRING, message_id BIGINT, split STRING, pos BIGINT, sent_at TIMESTAMP, label INT,"
    " pixels ARRAY<SMALLINT>"
)
_PROGRESS = (
    "batch BIGINT, feed STRING, last_sent BIGINT, last_arrived BIGINT, is_held BOOLEAN"
)
_PARTNER = {"image": "label", "label": "image"}


def salt_hot_keys(messages: DataFrame) -> DataFrame:
    """Add two salt columns that split a hot key's join into a grid of bounded buckets.

    Each message is hashed to one salt for its own feed and replicated across all salts of the
    other feed. A key with few messages has a single bucket, so its rows are not replicated.
    """
    bucket_exprs = {
        f"{feed}_salt": F.floor(
            F.count_if(F.col("feed") == feed) / (MAX_PART_MESSAGES + 1)
        )
        + 1
        for feed in _PARTNER
    }
    bucket_counts = messages.groupBy(EXAMPLE_KEY).agg(
        *(expr.alias(name) for name, expr in bucket_exprs.items())
    )
    hot_keys = materialize(bucket_counts.filter(F.greatest(*bucket_exprs) > 1))
    salted = messages.join(broadcast_if_small(hot_keys), EXAMPLE_KEY, "left").fillna(
        1, list(bucket_exprs)
    )
    for feed, salt_col in zip(_PARTNER, bucket_exprs):
        hashed_salt = F.array(F.pmod(F.xxhash64("message_id"), F.col(salt_col)))
        salts = F.when(F.col("feed") == feed, hashed_salt).otherwise(
            F.sequence(F.lit(0), F.col(salt_col) - 1)
        )
        salted = salted.withColumn(salt_col, F.explode(salts))
    return salted


class LabelPairing(StreamJob):
    """Appends to ``pairs`` each example's image-label pairs sent at most ``join_window`` apart.

    Late messages go to ``set_aside``. The rest are buffered once in ``held`` to be joined with
    later micro-batches. A buffered batch is evicted once arrival times on the other feed show that
    no match can still arrive on time. A sender's clock can therefore be arbitrarily far ahead; it
    only extends the retention of its own batch. Feeds must be in arrival order to within
    ``horizon``.
    """

    def __init__(
        self,
        images: DataFrame,
        labels: DataFrame,
        output: str,
        join_window: timedelta = timedelta(hours=24),
        max_lateness: timedelta = MAX_LATENESS,
        horizon: timedelta = TYPICAL_DEDUP_HORIZON,
        spec: ImageSpec = DEFAULT_SPEC,
    ):
        super().__init__(images.sparkSession, output)
        self._images = validate_images(images, spec)
        self._labels = validate_labels(labels, spec)
        self._reach = join_window
        self._is_late = is_late(max_lateness)
        self._horizon = horizon
        self._patience = to_micros(join_window + max_lateness + horizon)
        self._progress = StateTable(self.spark, self.path("progress"), _PROGRESS)
        self.held = AppendTable(self.spark, self.path("held"), _HELD)
        self.pairs = AppendTable(self.spark, self.path("pairs"), PAIRS)
        self.set_aside = AppendTable(self.spark, self.path("set_aside"), LATE_MESSAGES)

    def rows(self) -> DataFrame:
        def prepare_feed(messages: DataFrame, feed: str) -> DataFrame:
            valid_or_late = messages.filter(self._is_late | (F.col("status") == OK))
            return deduplicate_messages(
                valid_or_late, horizon=self._horizon
            ).withColumn("feed", F.lit(feed))

        images = self._images.withColumn("image", F.when(self._is_late, F.col("image")))
        labels = prepare_feed(self._labels, "label")
        return prepare_feed(images, "image").unionByName(
            labels, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prior_progress = self._progress.read_before(batch_id).collect()
        incoming = batch.filter(~self._is_late).select(self.held.schema.names)
        buffered = self.held.read(row.batch for row in prior_progress if row.is_held)
        self.commit(
            batch_id,
            {
                self.pairs: self._pairs(
                    incoming,
                    KeyBloomFilter(incoming.select(EXAMPLE_KEY)).matching(buffered),
                ),
                self.held: incoming,
                self.set_aside: batch.filter(self._is_late).withColumn(
                    "reason", F.lit("late")
                ),
                self._progress: self._progress_after(batch, batch_id, prior_progress),
            },
        )
        self.held.retire({row.batch for row in prior_progress if not row.is_held})

    def _progress_after(
        self, batch: DataFrame, batch_id: int, prior_progress: list
    ) -> DataFrame:
        """Return progress rows for each feed's buffered, newly expired and latest batches."""
        max_time_exprs = [
            F.max(F.unix_micros(name)) for name in ("sent_at", "arrived_at")
        ]
        rows = prior_progress + [
            (batch_id, *row, True)
            for row in batch.groupBy("feed").agg(*max_time_exprs).collect()
        ]
        latest_arrival = dict.fromkeys(_PARTNER, -math.inf)
        for _, feed, _, arrived, _ in rows:
            latest_arrival[feed] = max(latest_arrival[feed], arrived)
        active_ids = {
            commit_id
            for commit_id, feed, sent, *_ in rows
            if sent + self._patience >= latest_arrival[_PARTNER[feed]]
        }
        retained_rows = [
            (commit_id, feed, sent, arrived, commit_id in active_ids)
            for commit_id, feed, sent, arrived, was_buffered in rows
            if was_buffered or arrived == latest_arrival[feed]
        ]
        return small_table(self.spark, retained_rows, _PROGRESS).coalesce(1)

    def _pairs(self, incoming: DataFrame, buffered: DataFrame) -> DataFrame:
        messages = salt_hot_keys(
            incoming.withColumn("is_new", F.lit(True)).union(
                buffered.withColumn("is_new", F.lit(False))
            )
        )
        images, labels = (
            messages.filter(F.col("feed") == feed).alias(feed) for feed in _PARTNER
        )
        delay = micros_between("image.sent_at", "label.sent_at")
        is_new = F.col("image.is_new") | F.col("label.is_new")
        return (
            images.join(labels, [*EXAMPLE_KEY, "image_salt", "label_salt"])
            .filter(is_new & (F.abs(delay) <= to_micros(self._reach)))
            .select(
                F.col("image.message_id").alias("image_message_id"),
                F.col("label.message_id").alias("label_message_id"),
                *EXAMPLE_KEY,
                "label.label",
                delay.alias("delay_micros"),
                "image.pixels",
            )
        )
