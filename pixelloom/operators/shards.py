"""Validate, pair and decode shard files in the IDX format.

An images file contains the big-endian unsigned 32-bit integers 2051, count, height and width, then
one byte per pixel. A labels file contains 2049 and count, then one byte per label. Files ending in
``.gz`` are gzip-compressed. Python only decompresses and slices bytes, in bounded chunks; Spark
handles header parsing, validation, pairing and indexing.
"""

import gzip
import io
import math
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelloom.cluster import temporary_folder
from pixelloom.functions.matrices import to_list_array
from pixelloom.schemas import OK

IMAGES = "images"
LABELS = "labels"
SHARD_KEY = ["split", "shard"]

# Magic number (the first header field) and header size in bytes for each file kind.
MAGIC_NUMBER = {IMAGES: 2051, LABELS: 2049}
HEADER_BYTES = {IMAGES: 16, LABELS: 8}

_FILE = (
    "file_name STRING, split STRING, shard BIGINT, kind STRING, arrived_at TIMESTAMP"
)
_FILE_COLUMNS = ["file_name", *SHARD_KEY, "kind", "arrived_at"]
_PIECE = "STRUCT<first: BIGINT, n: BIGINT, data: BINARY>"
INSPECTED_FILES = f"{_FILE}, fault STRING, n_bytes BIGINT, declared_count BIGINT, height BIGINT, width BIGINT"
UNPACKED_FILES = f"{_FILE}, head BINARY, n_bytes BIGINT, piece BIGINT, {IMAGES} {_PIECE}, {LABELS} {_PIECE}"

# Maximum items and bytes per chunk. A single oversized image can exceed the byte limit.
PIECE_ITEMS = 1024
PIECE_BYTES = 4 << 20

_DAMAGE = (OSError, EOFError, zlib.error)
# By default, Parquet checks row group size too infrequently for multi-megabyte rows.
_PIECE_STORAGE = {
    "parquet.block.size": 8 * PIECE_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}


def _is_compressed() -> Column:
    return F.col("file_name").endswith(".gz")


def _value_for_kind(values: dict[str, int]) -> Column:
    return F.when(F.col("kind") == IMAGES, values[IMAGES]).otherwise(values[LABELS])


def _read_chunks(stream: BinaryIO, kind: str, header: bytes) -> Iterator[dict]:
    """Yield the chunks after the header in ``stream``, stopping at the first truncated one."""
    magic, count, *shape = struct.unpack(f">{len(header) // 4}I", header)
    item_bytes = math.prod(shape)
    if magic != MAGIC_NUMBER[kind] or not 0 < item_bytes < 1 << 31:
        return
    chunk_size = PIECE_ITEMS
    while chunk_size > 1 and chunk_size * item_bytes > PIECE_BYTES:
        chunk_size //= 2
    for start in range(0, count, chunk_size):
        n_items = min(chunk_size, count - start)
        data = stream.read(n_items * item_bytes)
        if len(data) < n_items * item_bytes:
            return
        yield {
            "piece": start // PIECE_ITEMS,
            kind: {"first": start, "n": n_items, "data": data},
        }


def _unpack(
    content: bytes | None, compressed: bool, kind: str | None = None
) -> Iterator[dict]:
    """Yield a file's chunks (if ``kind`` is given), then its header and length, in a single pass.

    The header and length are omitted if the content is null or is corrupt or truncated gzip data.
    """
    if content is None or (compressed and not content):
        yield {}
        return
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if compressed
        else io.BytesIO(content)
    )
    try:
        header = stream.read(HEADER_BYTES[kind or IMAGES])
        if len(header) == HEADER_BYTES.get(kind):
            yield from _read_chunks(stream, kind, header)
        yield {"head": header, "n_bytes": stream.seek(0, io.SEEK_END)}
    except _DAMAGE:
        yield {}


@contextmanager
def unpacked_files(files: DataFrame) -> Iterator[DataFrame]:
    """Read and decompress each file once into a temporary table scoped to the ``with`` block.

    Each file produces one row per chunk, plus a row with a null ``piece`` for its header and
    length. Metadata, labels and images are stored in separate columns to allow column pruning.
    """
    spark_schema = StructType.fromDDL(UNPACKED_FILES)
    arrow_schema = to_arrow_schema(spark_schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for record in _unpack(
                file.pop("content"), file.pop("compressed"), file["kind"]
            ):
                rows.append(file | record)
                n_bytes += len(record[file["kind"]]["data"]) if "piece" in record else 0
                if n_bytes >= PIECE_BYTES or len(rows) >= PIECE_ITEMS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    spark = files.sparkSession
    contents = files.select(
        *_FILE_COLUMNS, "content", _is_compressed().alias("compressed")
    )
    with temporary_folder(spark, "unpacked-files") as folder:
        contents.mapInArrow(unpack_batches, spark_schema).write.options(
            **_PIECE_STORAGE
        ).parquet(folder)
        yield spark.read.schema(spark_schema).parquet(folder)


def inspect_files(files: DataFrame) -> DataFrame:
    """Parse each file's header, record any file-level error in ``fault`` and drop the content.

    The error codes are ``bad_name``, ``unreadable``, ``bad_header`` and ``bad_length``.
    """

    @F.arrow_udf("head BINARY, n_bytes BIGINT")
    def read_gzip_metadata(contents: pa.Array) -> pa.Array:
        records = [
            next(_unpack(content.as_py(), compressed=True)) for content in contents
        ]
        return pa.array(records, pa.struct({"head": "binary", "n_bytes": "int64"}))

    def get_metadata_field(field: str, uncompressed: Column) -> Column:
        return (
            F.when(_is_compressed(), F.col("gzip")[field])
            .otherwise(uncompressed)
            .alias(field)
        )

    metadata = files.withColumn(
        "gzip", read_gzip_metadata(F.when(_is_compressed(), F.col("content")))
    ).select(
        *_FILE_COLUMNS,
        get_metadata_field("head", F.substring("content", 1, HEADER_BYTES[IMAGES])),
        get_metadata_field("n_bytes", F.length("content")),
    )
    return _parse_headers(metadata)


def inspect_unpacked(unpacked: DataFrame) -> DataFrame:
    """Return the same result as ``inspect_files`` for files that are already unpacked."""
    return _parse_headers(unpacked.where(F.col("piece").isNull()))


def _parse_headers(metadata: DataFrame) -> DataFrame:
    def read_uint32(index: int) -> Column:
        return F.conv(F.hex(F.substring("head", 4 * index + 1, 4)), 16, 10).try_cast(
            "bigint"
        )

    is_images = F.col("kind") == IMAGES
    n_bytes = F.col("n_bytes")
    has_header = (n_bytes >= _value_for_kind(HEADER_BYTES)) & (
        read_uint32(0) == _value_for_kind(MAGIC_NUMBER)
    )
    headers = metadata.withColumns(
        {
            "declared_count": F.when(has_header, read_uint32(1)),
            "height": F.when(has_header & is_images, read_uint32(2)),
            "width": F.when(has_header & is_images, read_uint32(3)),
        }
    )
    count, height, width = (
        F.coalesce(name, F.lit(1)).cast("decimal(10,0)")
        for name in ("declared_count", "height", "width")
    )
    error_code = (
        F.when(F.col("shard").isNull(), "bad_name")
        .when(n_bytes.isNull(), "unreadable")
        .when(F.col("declared_count").isNull(), "bad_header")
        .when(
            count * height * width != n_bytes - _value_for_kind(HEADER_BYTES),
            "bad_length",
        )
    )
    return headers.select(
        *_FILE_COLUMNS,
        error_code.alias("fault"),
        "n_bytes",
        "declared_count",
        "height",
        "width",
    )


def pair_files(inspected: DataFrame) -> DataFrame:
    """Validate each shard's file pair, adding ``status``, ``has_partner`` and ``ready_at``.

    ``status`` is the file's ``fault`` if set, otherwise ``unpaired``, ``duplicate``,
    ``count_mismatch`` or ``ok``. ``ready_at`` is the arrival time of the shard's last file.
    """
    bad_name_key = F.when(F.col("shard").isNull(), F.col("file_name"))
    shard_window = Window.partitionBy(*SHARD_KEY, "_loner")

    def has_multiple_values(column: Column) -> Column:
        return (
            ~F.min(column)
            .over(shard_window)
            .eqNullSafe(F.max(column).over(shard_window))
        )

    is_valid = F.col("fault").isNull()
    status = (
        F.when(~is_valid, F.col("fault"))
        .when(~has_multiple_values(F.when(is_valid, F.col("kind"))), "unpaired")
        .when(F.count("*").over(shard_window) > 2, "duplicate")
        .when(has_multiple_values(F.col("declared_count")), "count_mismatch")
        .otherwise(OK)
    )
    pair_columns = {
        "status": status,
        "has_partner": has_multiple_values(F.col("kind")),
        "ready_at": F.max("arrived_at").over(shard_window),
    }
    return (
        inspected.withColumn("_loner", bad_name_key)
        .withColumns(pair_columns)
        .drop("_loner")
    )


def loadable_shards(paired: DataFrame) -> DataFrame:
    """Return one row per shard whose files both have status ``ok``."""
    return paired.where((F.col("status") == OK) & (F.col("kind") == IMAGES)).select(
        *SHARD_KEY, "declared_count", "height", "width", "ready_at"
    )


def _pieces(unpacked: DataFrame, kind: str) -> DataFrame:
    return unpacked.where(F.col(kind).isNotNull()).select(*SHARD_KEY, "piece", kind)


def _concat_bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), np.uint8)


def _explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode joined image and label chunks into one row per image."""
    for batch in batches:
        counts = batch["n"].to_numpy()
        chunk_index = np.repeat(np.arange(len(counts)), counts)
        index_in_chunk = (
            np.arange(len(chunk_index)) - (np.cumsum(counts) - counts)[chunk_index]
        )
        shapes = np.column_stack([batch["height"], batch["width"]])[chunk_index]
        offsets = np.append(0, np.cumsum(shapes.prod(axis=1)))
        pixels = _concat_bytes(batch["pixels"]).astype(np.int16)
        yield pa.record_batch(
            {
                "origin": batch["origin"].take(chunk_index),
                "item_index": batch["first"].to_numpy()[chunk_index] + index_in_chunk,
                "shape": to_list_array(shapes),
                "pixels": pa.ListArray.from_arrays(offsets, pixels),
                "label": _concat_bytes(batch["labels"]).astype(np.int32),
            }
        )


def decode_shards(
    unpacked: DataFrame, shards: DataFrame, *extra_columns: str
) -> DataFrame:
    """Decode the given loadable shards into one row per image, with its ``item_index`` and label.

    Images and labels are joined by chunk before decoding, so the join's shuffle also spreads a
    large shard across many tasks. ``extra_columns`` are passed through from ``shards``.
    """
    first_index, n_items = (
        F.coalesce(f"{IMAGES}.{name}", f"{LABELS}.{name}") for name in ("first", "n")
    )
    label_start = (first_index - F.col(f"{LABELS}.first") + 1).cast("int")
    # Left join from the labels, because zero-pixel images produce no chunks.
    paired_chunks = (
        _pieces(unpacked, LABELS)
        .join(shards, SHARD_KEY)
        .join(_pieces(unpacked, IMAGES).hint("merge"), [*SHARD_KEY, "piece"], "left")
        .select(
            F.struct(*SHARD_KEY, *extra_columns).alias("origin"),
            "height",
            "width",
            first_index.alias("first"),
            n_items.alias("n"),
            F.col(f"{IMAGES}.data").alias("pixels"),
            F.substring(f"{LABELS}.data", label_start, n_items.cast("int")).alias(
                "labels"
            ),
        )
    )
    schema = (
        f"origin {paired_chunks.schema['origin'].dataType.simpleString()}, item_index BIGINT,"
        " shape ARRAY<BIGINT>, pixels ARRAY<SMALLINT>, label INT"
    )
    return paired_chunks.mapInArrow(_explode_chunks, schema).select(
        "origin.*",
        "item_index",
        F.col("shape").try_cast("array<int>"),
        "pixels",
        "label",
    )
