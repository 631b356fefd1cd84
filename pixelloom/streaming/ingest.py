"""Streaming ingestion of shard files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.operators.joins import broadcast_if_small
from pixelloom.operators.shards import (
    INSPECTED_FILES,
    UNPACKED_FILES,
    decode_shards,
    inspect_unpacked,
    loadable_shards,
    pair_files,
    unpacked_files,
)
from pixelloom.schemas import OK, SHARD_FILES_SCHEMA
from pixelloom.sources.shard_files import empty_shard_files, stream_shard_files
from pixelloom.sources.tables import AppendTable, StateTable
from pixelloom.streaming.job import StreamJob

STREAMED_EXAMPLES_SCHEMA = (
    "split STRING, shard BIGINT, item_index BIGINT, shape ARRAY<INT>, pixels ARRAY<SMALLINT>,"
    " label INT, ready_at TIMESTAMP"
)


class ShardIngest(StreamJob):
    """Appends a shard's images to ``examples`` once both of its files have arrived and are valid.

    Unmatched files are buffered indefinitely: the header is stored in ``waiting``, and the chunks
    are written once to ``parked`` and read back only when the matching file arrives. Corrupt files,
    and valid files whose pair fails validation, are recorded in ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output: str,
        batch_bytes: int | None = None,
    ):
        super().__init__(spark, output)
        self._folder = input_dir
        self._batch_bytes = batch_bytes
        self.examples = AppendTable(
            self.spark, self.path("examples"), STREAMED_EXAMPLES_SCHEMA
        )
        self.quarantine = AppendTable(
            self.spark, self.path("quarantine"), "file_name STRING, reason STRING"
        )
        self.waiting = StateTable(
            self.spark, self.path("waiting"), f"{INSPECTED_FILES}, batch BIGINT"
        )
        self.parked = AppendTable(
            self.spark, self.path("parked_pieces"), UNPACKED_FILES
        )
        self.empty_files = StateTable(
            self.spark, self.path("empty_files"), SHARD_FILES_SCHEMA
        )

    def rows(self) -> DataFrame:
        return stream_shard_files(self.spark, self._folder, self._batch_bytes)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with unpacked_files(
            batch_df.unionByName(self._new_empty_files(batch_id))
        ) as chunks_df:
            new_df = inspect_unpacked(chunks_df).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
            files_df = pair_files(
                new_df.unionByName(self.waiting.read_before(batch_id))
            ).persist()
            try:
                self._settle(chunks_df, files_df, batch_id)
            finally:
                files_df.unpersist()

    def _new_empty_files(self, batch_id: int) -> DataFrame:
        """Find new empty files, which the stream skips; save the listing so replays match."""
        listing_df = self.empty_files.commit(
            empty_shard_files(self.spark, self._folder), batch_id
        )
        return listing_df.join(
            self.empty_files.read_before(batch_id), "file_name", "left_anti"
        )

    def _settle(self, chunks_df: DataFrame, files_df: DataFrame, batch_id: int) -> None:
        is_new = F.col("batch") == batch_id
        is_valid = F.col("fault").isNull()
        is_paired = F.col("has_partner")
        is_ok = F.col("status") == OK
        earlier_batches = (
            files_df.filter(is_ok & ~is_new).select("batch").distinct().collect()
        )
        buffered_df = self.parked.read(row.batch for row in earlier_batches)
        examples_df = decode_shards(
            buffered_df.unionByName(chunks_df), loadable_shards(files_df), "ready_at"
        )
        rejected_df = files_df.filter(
            F.when(is_valid, is_paired & ~is_ok).otherwise(is_new)
        )
        unmatched_df = files_df.filter(is_new & is_valid & ~is_paired).select(
            "file_name"
        )
        self.commit(
            batch_id,
            {
                self.examples: examples_df,
                self.quarantine: rejected_df.withColumnRenamed("status", "reason"),
                self.parked: chunks_df.join(
                    broadcast_if_small(unmatched_df), "file_name", "left_semi"
                ),
                self.waiting: files_df.filter(~is_paired & F.col("shard").isNotNull()),
            },
        )
