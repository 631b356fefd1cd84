"""Read feeds as streams, deduplicate messages and detect late arrivals."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from pixelloom.functions.times import add_duration, to_micros, micros_between
from pixelloom.sources.folders import file_stream_options

MAX_LATENESS = timedelta(hours=48)
# Out-of-order tolerance for jobs that rely on ``arrived_at`` ordering.
TYPICAL_DEDUP_HORIZON = timedelta(hours=24)

# The watermark starts at the Unix epoch and drops older rows, so shift its time column forward.
_CLOCK_SHIFT = timedelta(days=2000 * 365)


def read_feed(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read Parquet files under ``folder`` recursively as a stream with the given schema.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size, oldest
    files first.
    """
    reader = spark.readStream.schema(schema).options(**file_stream_options(batch_bytes))
    return reader.parquet(str(folder))


def _watermark_interval(duration: timedelta) -> str:
    """Format a watermark delay, adding a second because rows on the boundary are dropped."""
    return f"{duration // timedelta(seconds=1) + 1} seconds"


def _deduplicate_within_batches(messages: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming deduplication has no map-side step, so without this every copy of a heavily
    duplicated message would be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema)


def deduplicate_messages(
    messages: DataFrame, key: str = "message_id", horizon: timedelta | None = None
) -> DataFrame:
    """Deduplicate messages by ``key``.

    By default every ID stays in state, which is exact for any arrival order. If the queue delivers
    in ``arrived_at`` order to within a known bound, pass that bound as ``horizon`` so a watermark
    can evict old IDs.
    """
    pre_deduped = _deduplicate_within_batches(messages, key)
    if horizon is None:
        return pre_deduped.dropDuplicates([key])
    time_shifted = pre_deduped.withColumn(
        "_clock", add_duration("arrived_at", _CLOCK_SHIFT)
    )
    watermarked = time_shifted.withWatermark("_clock", _watermark_interval(horizon))
    return watermarked.dropDuplicates([key, "_clock"]).drop("_clock")


def is_late(max_lateness: timedelta = MAX_LATENESS) -> Column:
    """Return whether a message arrived more than ``max_lateness`` after it was sent.

    This uses only the message's own timestamps, so it is independent of batching.
    """
    return micros_between("sent_at", "arrived_at") > to_micros(max_lateness)
