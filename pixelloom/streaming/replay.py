"""Replay archived feeds through a streaming job to backfill its tables or test a change."""

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import run_concurrently, temporary_folder
from pixelloom.sources.folders import exists, join_path, make_folder, move
from pixelloom.sources.shard_files import shard_file_name, write_shard_files
from pixelloom.streaming.job import StreamJob
from pixelloom.streaming.messages import read_feed

# State partition sizing: the minimum justifies a partition's fixed overhead, and the maximum
# limits how much state it has to hold.
MIN_MESSAGES_PER_PARTITION = 5_000
MAX_MESSAGES_PER_PARTITION = 5_000_000
# Each delivery is one micro-batch, so large archives are split into more deliveries than requested.
MAX_MESSAGES_PER_DELIVERY = 50_000_000

_Stage = Callable[[DataFrame, Column, str], None]


class _Feed(NamedTuple):
    archive: DataFrame
    stage: _Stage
    staging: str
    inbox: str


def _stage_messages(archive: DataFrame, delivery: Column, folder: str) -> None:
    archive.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        folder
    )


def _stage_shard_files(archive: DataFrame, delivery: Column, folder: str) -> None:
    relative_path = F.format_string(
        "delivery=%d/%s", delivery, shard_file_name(stamped=True)
    )
    write_shard_files(archive, folder, relative_path)


class Replay:
    """Replays archives into input folders in arrival order, split into several deliveries.

    For each delivery, the job restarts from its checkpoint, processes the new data and stops,
    simulating a scheduled run.
    """

    def __init__(self, spark: SparkSession, n_deliveries: int = 2):
        self._spark = spark
        self._scratch = ExitStack()
        self._folder = self._scratch.enter_context(temporary_folder(spark, "replay"))
        self._n_deliveries = n_deliveries
        self._feeds: list[_Feed] = []

    def messages(self, archive: DataFrame, schema: str) -> DataFrame:
        """Register a message archive and return the stream it will be replayed on."""
        return read_feed(self._spark, self._add(archive, _stage_messages), schema)

    def shard_folder(self, archive: DataFrame) -> str:
        """Register a ``shard_files`` table and return the folder that receives one file per row."""
        return self._add(archive, _stage_shard_files)

    def play(self, job: StreamJob) -> None:
        """Run the job on each delivery in turn, then delete the temporary input folders."""
        with self._scratch:
            self._deliver_to(job)

    def _deliver_to(self, job: StreamJob) -> None:
        boundaries, n_messages = self._divide_time_line(self._n_deliveries)
        arrival = F.unix_micros("arrived_at")
        delivery = F.size(
            F.filter(
                F.lit(boundaries).cast("array<bigint>"),
                lambda boundary: boundary < arrival,
            )
        )
        writes = [
            partial(feed.stage, feed.archive, delivery, feed.staging)
            for feed in self._feeds
        ]
        run_concurrently(self._spark, *writes)
        for delivery_id in range(len(boundaries) + 1):
            for feed in self._feeds:
                staged_path = join_path(feed.staging, f"delivery={delivery_id}")
                if exists(self._spark, staged_path):
                    move(
                        self._spark,
                        staged_path,
                        join_path(feed.inbox, str(delivery_id)),
                    )
            job.catch_up(self._state_partitions(n_messages))

    def _add(self, archive: DataFrame, stage_fn: _Stage) -> str:
        folder = join_path(self._folder, f"feed-{len(self._feeds)}")
        feed = _Feed(
            archive, stage_fn, join_path(folder, "staging"), join_path(folder, "inbox")
        )
        make_folder(self._spark, feed.inbox)
        self._feeds.append(feed)
        return feed.inbox

    def _divide_time_line(self, n_deliveries: int) -> tuple[list[int], int]:
        """Return the time boundaries between similarly sized deliveries, and the message count."""
        arrival_times = [
            feed.archive.select(F.unix_micros("arrived_at").alias("at"))
            for feed in self._feeds
        ]
        quantiles = [(i + 1) / n_deliveries for i in range(n_deliveries)]
        summary = reduce(DataFrame.union, arrival_times).agg(
            F.percentile_approx("at", quantiles), F.count("*")
        )
        boundaries, n_messages = summary.first()
        if n_messages > n_deliveries * MAX_MESSAGES_PER_DELIVERY:
            return self._divide_time_line(
                math.ceil(n_messages / MAX_MESSAGES_PER_DELIVERY)
            )
        return (boundaries or [])[:-1], n_messages

    def _state_partitions(self, n_messages: int) -> int:
        n_cores = self._spark.sparkContext.defaultParallelism
        target_partitions = min(n_cores, n_messages // MIN_MESSAGES_PER_PARTITION)
        return max(2, target_partitions, n_messages // MAX_MESSAGES_PER_PARTITION)
