"""Block storage of training data for iterative training.

Examples are shuffled once, by a hash of their key, into blocks indexed by *shard* and *leg*.
Shards train in parallel; legs are the sequential training rounds within an epoch. Each block is a
single bounded-size row of a Parquet table in shared storage. Later passes therefore need neither
a shuffle of examples nor a cache that could be lost with an executor, and the blocks do not depend
on the input partitioning. Leg partitions are read one at a time to avoid listing all files at once.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import ModelBroadcast, small_batches, temporary_folder
from pixelloom.errors import InvalidSettingError, NoTrainingDataError
from pixelloom.functions.matrices import (
    chunk_slices,
    scale_matrix,
    to_list_array,
    to_matrix,
)
from pixelloom.operators.dataset import select_split, filter_valid_examples
from pixelloom.schemas import (
    DEFAULT_SPEC,
    MAX_PIXEL,
    RAW_PIXELS,
    TRAIN,
    ImageSpec,
    ModelInput,
)
from pixelloom.sources.folders import join_path, list_names
from pixelloom.sources.tables import SnapshotTable, small_table

MAX_BLOCK_ROWS = 32_768
MAX_BLOCK_BYTES = 32 << 20
# Limits on the count and approximate total size of the partial results that one task aggregates.
MAX_FAN_IN = 32
MAX_FAN_IN_BYTES = 64 << 20
# Collect partial results up to about this size directly to the driver, saving small jobs a stage.
MAX_COLLECTED_BYTES = 5 << 20

_ROWS = "key BIGINT, label INT, inputs BINARY"
_BLOCKS = "shard INT, keys ARRAY<BIGINT>, labels ARRAY<INT>, inputs BINARY, leg INT"
_LAYOUT = "n_shards INT, n_legs INT, n_rows BIGINT, spec STRING"
_PARTIALS = "slot INT, origin BIGINT, dtype STRING, vector BINARY"


class Layout(NamedTuple):
    """Block layout: the number of parallel shards and of sequential rounds (legs) per epoch."""

    n_shards: int
    n_legs: int

    @classmethod
    def plan(cls, n_rows: int, row_bytes: int, n_shards: int | None = None) -> "Layout":
        """Choose a layout from the data size, independent of the cluster size.

        The shard count grows with the square root of the row count, so larger datasets get both
        more parallelism and more sequential updates.
        """
        if n_shards is None:
            n_shards = 2 ** int(math.log2(max(2, math.sqrt(n_rows) / 16)))
        rows_per_block = max(1, min(MAX_BLOCK_ROWS, MAX_BLOCK_BYTES // row_bytes))
        return cls(n_shards, max(1, math.ceil(n_rows / (n_shards * rows_per_block))))


class Block(NamedTuple):
    """The unscaled examples for one shard and leg, sorted by key."""

    number: int
    keys: np.ndarray
    labels: np.ndarray
    inputs: np.ndarray
    divisor: float

    def take(
        self, rows: np.ndarray, dtype: type = np.float64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled inputs and the labels at the given row indices."""
        return scale_matrix(self.inputs[rows], self.divisor, dtype), self.labels[rows]

    def in_pieces(
        self, rows: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the given rows (all by default) in cache-sized float64 chunks."""
        rows = np.arange(len(self.keys)) if rows is None else rows
        return (
            self.take(rows[chunk])
            for chunk in chunk_slices(len(rows), self.inputs.shape[1])
        )


class Encoding(NamedTuple):
    """Shape and storage format of the examples: uint8 for raw pixels, float32 otherwise."""

    source: ModelInput
    n_inputs: int
    n_classes: int

    @classmethod
    def of_images(cls, spec: ImageSpec) -> "Encoding":
        return cls(RAW_PIXELS, spec.n_pixels, spec.n_classes)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(np.uint8 if self.source == RAW_PIXELS else np.float32)

    @property
    def row_bytes(self) -> int:
        return self.n_inputs * self.dtype.itemsize

    def pack_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate each batch by key, validate it and serialize its inputs for the shuffle."""
        for batch in batches:
            keys, first_indices = np.unique(batch["key"].to_numpy(), return_index=True)
            labels = batch["label"].fill_null(-1).to_numpy()[first_indices]
            inputs = to_matrix(batch["inputs"], self.n_inputs)[first_indices]
            if labels.min() < 0 or labels.max() >= self.n_classes:
                raise ValueError(
                    f"every label must be between 0 and {self.n_classes - 1}"
                )
            if self.dtype == np.uint8 and (
                inputs.min() < 0 or inputs.max() > MAX_PIXEL
            ):
                raise ValueError(f"every pixel must be between 0 and {MAX_PIXEL}")
            buffers = [None, pa.py_buffer(inputs.astype(self.dtype))]
            packed = pa.Array.from_buffers(
                pa.binary(self.row_bytes), len(keys), buffers
            )
            yield pa.record_batch(
                {"key": keys, "label": labels, "inputs": packed.cast("binary")}
            )

    def unpack_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for block_number, keys, labels, inputs in zip(*batch.columns):
                yield Block(
                    block_number.as_py(),
                    keys.values.to_numpy(),
                    labels.values.to_numpy(),
                    np.frombuffer(inputs.as_buffer(), self.dtype).reshape(
                        -1, self.n_inputs
                    ),
                    self.source.divisor,
                )


class BlockPartitions:
    """The ``leg`` partitions of a block table. Only the most recently opened one is memoized."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self._folder = spark, folder
        partition_specs = (name.partition("=") for name in list_names(spark, folder))
        self.numbers = sorted(
            int(value) for column, _, value in partition_specs if column == "leg"
        )
        self.open = lru_cache(maxsize=1)(self._open)

    def _open(self, leg: int) -> DataFrame:
        reader = self.spark.read.schema(_BLOCKS).option("basePath", self._folder)
        return reader.parquet(join_path(self._folder, f"leg={leg}"))

    def count_examples(self) -> int:
        count_expr = F.sum(F.array_size("labels"))
        return sum(self.open(leg).agg(count_expr).first()[0] for leg in self.numbers)


@dataclass(frozen=True)
class TrainingSet:
    """Stored training blocks with support for distributed aggregation."""

    legs: BlockPartitions
    layout: Layout
    encoding: Encoding
    n_rows: int

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        folder: str,
        encoding: Encoding,
        key: str = "pos",
        sized_like: DataFrame | None = None,
        n_shards: int | None = None,
    ) -> "TrainingSet":
        """Deduplicate ``rows`` by key and write them to ``folder`` as blocks.

        If counting ``rows`` would scan the input column, pass ``sized_like`` to estimate the count
        from a DataFrame with roughly the same keys, such as the unfiltered rows.
        """
        n_keys = (sized_like or rows).agg(F.approx_count_distinct(key)).first()[0]
        layout = Layout.plan(n_keys, encoding.row_bytes, n_shards)
        bucket = F.pmod(F.xxhash64("key"), layout.n_shards * layout.n_legs)
        blocks_df = (
            rows.select(
                F.col(key).cast("bigint").alias("key"),
                F.col("label").cast("int"),
                F.col(encoding.source.column).alias("inputs"),
            )
            .mapInArrow(encoding.pack_rows, _ROWS)
            .withColumn("shard", (bucket % layout.n_shards).cast("int"))
            .withColumn("leg", F.floor(bucket / layout.n_shards).cast("int"))
            .repartitionById(layout.n_shards, "shard")
            .dropDuplicates(["shard", "leg", "key"])
            .groupBy("shard", "leg")
            .applyInArrow(_pack_block, _BLOCKS)
        )
        spark = rows.sparkSession
        with small_batches(spark):
            partitions = BlockPartitions(
                spark, _block_table(spark, folder).write(blocks_df)
            )
        n_rows = partitions.count_examples()
        if not n_rows:
            raise NoTrainingDataError("there is no usable example to train on")
        return cls(partitions, layout, encoding, n_rows)

    def add_up(
        self,
        map_fn: Callable[[Block, Any], Sequence[np.ndarray]],
        parameters: Any,
        leg: int | None = None,
    ) -> list[np.ndarray]:
        """Sum the vectors from ``map_fn(block, parameters)`` over one leg's blocks, or all blocks.

        Executors sum the vectors by tree aggregation, so the data collected per leg does not grow
        with the shard count. Block numbers determine the tree, so the sums do not depend on the
        number of executors or on task retries.
        """
        broadcast = ModelBroadcast(self.legs.spark, parameters)
        totals = {}
        try:
            for leg_number in self.legs.numbers:
                if leg in (None, leg_number):
                    for slot, vector in enumerate(
                        self._add_up_leg(map_fn, broadcast, leg_number)
                    ):
                        totals[slot] = totals.get(slot, 0) + vector
        finally:
            broadcast.release()
        return list(totals.values())

    def _add_up_leg(
        self, map_fn: Callable, broadcast: ModelBroadcast, leg: int
    ) -> list[np.ndarray]:
        encoding = self.encoding

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in encoding.unpack_blocks(batches):
                for slot, vector in enumerate(map_fn(block, broadcast.get())):
                    yield _partial_sum_batch(slot, block.number, vector)

        leg_df = self.legs.open(leg)
        n_partials = self.layout.n_shards
        numbered_df = leg_df.selectExpr(
            f"leg * {n_partials}L + shard", "keys", "labels", "inputs"
        )
        partials = numbered_df.mapInArrow(compute_partials, _PARTIALS)
        fan_in = max(2, min(MAX_FAN_IN, MAX_FAN_IN_BYTES // broadcast.n_bytes))
        while n_partials > fan_in:
            branches_df = partials.withColumn(
                "branch", F.floor(F.col("origin") / fan_in)
            )
            partials = branches_df.groupBy("slot", "branch").applyInArrow(
                _sum_branch, _PARTIALS
            )
            n_partials = math.ceil(n_partials / fan_in)
        # A float64 total is as large as two float32 partial results.
        if n_partials > max(2, MAX_COLLECTED_BYTES // broadcast.n_bytes):
            partials = partials.groupBy("slot").applyInArrow(_sum_root, _PARTIALS)
        with small_batches(self.legs.spark):
            table = partials.toArrow()
        return [
            _add(table, slot)
            for slot in range(pc.count_distinct(table["slot"]).as_py())
        ]


def _block_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(
        spark, folder, _BLOCKS, partition_by=["leg"], maxRecordsPerFile=1
    )


def _concat_in_order(values: pa.ChunkedArray, order: np.ndarray) -> pa.Array:
    """Concatenate equal-length byte strings in ``order``, copying each directly to its offset."""
    positions = np.argsort(order)
    width = len(values[0].as_buffer())
    data = np.empty((len(values), width), np.uint8)
    for chunk in chunk_slices(len(values), width):
        chunk_bytes = b"".join(values[chunk].to_numpy())
        data[positions[chunk]] = np.frombuffer(chunk_bytes, np.uint8).reshape(-1, width)
    offsets = np.array([0, data.size], np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    order = np.argsort(rows["key"].to_numpy())
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "keys": to_list_array(rows["key"].to_numpy()[np.newaxis, order]),
            "labels": to_list_array(rows["label"].to_numpy()[np.newaxis, order]),
            "inputs": _concat_in_order(rows["inputs"], order),
            "leg": rows["leg"][:1],
        }
    )


def _partial_sum_batch(slot: int, origin: int, vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slot": pa.array([slot], pa.int32()),
            "origin": [origin],
            "dtype": [vector.dtype.name],
            "vector": [vector.tobytes()],
        }
    )


def _add(partials: pa.Table, slot: int) -> np.ndarray:
    """Sum the vectors for ``slot`` in float64, ordered by ``origin``."""
    row_indices = np.flatnonzero(partials["slot"].to_numpy() == slot)
    vectors = [
        np.frombuffer(partials["vector"][i].as_buffer(), partials["dtype"][i].as_py())
        for i in row_indices[np.argsort(partials["origin"].to_numpy()[row_indices])]
    ]
    total = np.zeros(len(vectors[0]))
    for vector in vectors:
        total += vector
    return total


def _sum_branch(partials: pa.Table) -> pa.Table:
    slot, branch, dtype = (
        partials[name][0].as_py() for name in ("slot", "branch", "dtype")
    )
    return pa.Table.from_batches(
        [_partial_sum_batch(slot, branch, _add(partials, slot).astype(dtype))]
    )


def _sum_root(partials: pa.Table) -> pa.Table:
    """Compute the final sum without downcasting, so it matches a sum computed on the driver."""
    slot = partials["slot"][0].as_py()
    return pa.Table.from_batches([_partial_sum_batch(slot, 0, _add(partials, slot))])


def write_training_images(
    examples: DataFrame,
    folder: str,
    spec: ImageSpec = DEFAULT_SPEC,
    n_shards: int | None = None,
) -> TrainingSet:
    """Write the valid examples of the train split to ``folder`` as blocks."""
    train_df = select_split(examples, TRAIN)
    encoding = Encoding.of_images(spec)
    valid_df = filter_valid_examples(train_df, spec=spec)
    return TrainingSet.write(
        valid_df, folder, encoding, sized_like=train_df, n_shards=n_shards
    )


def load_or_write_training_images(
    examples: DataFrame,
    folder: str,
    spec: ImageSpec = DEFAULT_SPEC,
    n_shards: int | None = None,
) -> TrainingSet:
    """Load the training blocks from ``folder``, or write them with their layout and row count.

    Only the first call reads ``examples``.
    """
    spark = examples.sparkSession
    blocks_path = join_path(folder, "blocks")
    layout_table = SnapshotTable(spark, join_path(folder, "layout"), _LAYOUT)
    if not layout_table.exists():
        data = write_training_images(examples, blocks_path, spec, n_shards)
        layout_table.commit(
            small_table(spark, [(*data.layout, data.n_rows, repr(spec))], _LAYOUT)
        )
        return data
    metadata = layout_table.read().first()
    if metadata.spec != repr(spec):
        raise InvalidSettingError(
            f"the examples in {folder} were laid out for {metadata.spec}"
        )
    layout = Layout(metadata.n_shards, metadata.n_legs)
    encoding = Encoding.of_images(spec)
    partitions = BlockPartitions(
        spark, _block_table(spark, blocks_path).newest_folder()
    )
    return TrainingSet(partitions, layout, encoding, metadata.n_rows)


@contextmanager
def training_images(
    examples: DataFrame, spec: ImageSpec = DEFAULT_SPEC, n_shards: int | None = None
) -> Iterator[TrainingSet]:
    """Yield the valid examples of the train split as blocks in a temporary folder."""
    with temporary_folder(examples.sparkSession, "training-blocks") as folder:
        yield write_training_images(examples, folder, spec, n_shards)
