"""Base class for streaming jobs: checkpointing, state store config and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelloom.cluster import run_concurrently
from pixelloom.sources.folders import join_path
from pixelloom.sources.tables import Table

# RocksDB keeps state on disk instead of the heap, and changelog checkpointing uploads only changes.
# No-data micro-batches are disabled because no job emits rows when the watermark advances.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def _stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys while a starting query copies the session config."""
    original_conf = spark.conf.getAll
    settings = {
        key: value
        for key, value in _STREAM_DEFAULTS.items()
        if key not in original_conf
    }
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query and the tables it maintains under ``output``.

    Each table commits a micro-batch with the batch ID as its version. On restart, Spark replays the
    unfinished batch with the same ID. Tables that already committed it skip the write and the rest
    catch up, so no rows are lost or duplicated. Jobs keep no in-memory state between batches.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)

    def path(self, name: str) -> str:
        return join_path(self.output, name)

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``process``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Must be idempotent."""

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` or else with ``availableNow``.

        ``state_partitions`` is fixed on first start and defaults to the session's shuffle partitions.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.rows()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with _stream_settings(self.spark, state_partitions):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(state_partitions=state_partitions).awaitTermination()

    def commit(self, batch_id: int, outputs: dict[Table, DataFrame]) -> None:
        """Write a batch's independent outputs concurrently."""
        writes = [partial(table.commit, df, batch_id) for table, df in outputs.items()]
        run_concurrently(self.spark, *writes)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if no table needs it; state only advances if it is fully computed.
        try:
            batch_df.persist().count()
            self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()
