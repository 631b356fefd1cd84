"""Store a corpus as a single token id stream in grammar-compressed files with random access.

A token directory contains two Parquet tables, so Spark commits it safely on any file system:

- ``shards``: one row per shard of consecutive documents, in ascending ``doc_id`` order. It stores
  the document ids and lengths and the arrays of the shard's Re-Pair ``Grammar``, each in NumPy's
  ``.npy`` format with the narrowest integer type. ``offset`` is the shard's token offset within its
  ``part``, the range partition of documents written by one task.
- ``parts``: the global token offsets of each partition. This table is written last.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelloom.cluster import ModelBroadcast
from pixelloom.errors import MissingInputError
from pixelloom.llm.documents import select_id_and_text, slice_batches, text_hash
from pixelloom.llm.grammar import Grammar
from pixelloom.llm.pieces import ID_TYPE, PieceEncoder, to_binary_array
from pixelloom.sources.folders import exists, join_path

SHARD_TEXT_BYTES = 2 << 20
SHARDS_PER_FILE = 64

_SHARDS_SCHEMA = (
    "part INT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, "
    + ", ".join(f"{name} BINARY" for name in Grammar._fields)
)
_PARTS_SCHEMA = "part INT, part_start BIGINT, part_stop BIGINT"
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, id_bytes BINARY"


def _to_npy(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values.astype(np.min_scalar_type(values.max(initial=0))))
    return buffer.getvalue()


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            [row] = batch.slice(row_index, 1).to_pylist()
            yield row, Grammar(
                *(np.load(io.BytesIO(row[name])) for name in Grammar._fields)
            )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Encode each row with the tokenizers library and write the ids to the new directory ``path``.

    ``end_id`` is appended to each document, so null or empty text encodes to that id alone. A shard
    contains whole documents totaling at most ``shard_text_bytes`` of text, or one larger document.
    Null document ids sort first, ties on id are broken by text hash, and duplicate rows are kept.
    Other columns are ignored. Empty input produces a directory that reads back as empty.
    """
    spark = documents.sparkSession
    encoder = ModelBroadcast(spark, PieceEncoder(tokenizer_json))

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in slice_batches(batches, max_bytes=shard_text_bytes):
            ids, bounds = encoder.cached().encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            row = {
                "part": batch["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_lengths": [np.diff(bounds) + 1],
            }
            arrays = Grammar.compress(ids)._asdict()
            yield pa.record_batch(
                row | {name: [_to_npy(array)] for name, array in arrays.items()}
            )
            offset += len(ids)

    sort_keys = ["doc_id", text_hash()]
    sorted_docs = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        compress_shards, _SHARDS_SCHEMA
    )
    options = {
        "maxRecordsPerFile": SHARDS_PER_FILE,
        "parquet.enable.dictionary": "false",
    }
    shards.write.options(**options).parquet(
        join_path(path, "shards"), compression="none"
    )

    written_shards = spark.read.schema(_SHARDS_SCHEMA).parquet(
        join_path(path, "shards")
    )
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_stop = F.sum("size").over(Window.orderBy("part"))
    parts = part_sizes.select(
        "part",
        (part_stop - F.col("size")).alias("part_start"),
        part_stop.alias("part_stop"),
    )
    parts.write.parquet(join_path(path, "parts"))


def _tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    if not exists(spark, join_path(path, "parts", "_SUCCESS")):
        raise MissingInputError(f"no finished token files at {path}")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(join_path(path, "shards"))
    return shards, spark.read.schema(_PARTS_SCHEMA).parquet(join_path(path, "parts"))


def _with_start_offset(shards: DataFrame, parts: DataFrame) -> DataFrame:
    """Add the global ``start`` offset. ``parts`` has one row per write task, so it is broadcast."""
    joined = shards.join(F.broadcast(parts), "part")
    return joined.withColumn("start", F.col("part_start") + F.col("offset"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, id_bytes`` for each document, without a shuffle.

    ``start`` is the document's global token offset. ``id_bytes`` contains the token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            ids = grammar.expand(0, shard["n_tokens"]).astype(ID_TYPE)
            bounds = np.cumsum([0, *shard["doc_lengths"]])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "id_bytes": to_binary_array(ids, bounds),
                }
            )

    return _with_start_offset(*_tables(spark, path)).mapInArrow(
        decompress_shards, _DOCUMENTS_SCHEMA
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as ``start, id_bytes``, one row per overlapping shard.

    Other partitions are skipped using Parquet statistics, and only the requested ids are
    decompressed. The range is clipped to the bounds of the stream.
    """

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_shards(batches):
            ids = grammar.expand(
                shard["first"] - shard["start"], shard["end"] - shard["start"]
            )
            yield pa.record_batch(
                {"start": [shard["first"]], "id_bytes": [ids.astype(ID_TYPE).tobytes()]}
            )

    shards, parts = _tables(spark, path)
    parts = parts.filter((F.col("part_start") < stop) & (F.col("part_stop") > start))
    min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
    candidates = _with_start_offset(
        shards.filter(F.col("part").between(min_part, max_part)), parts
    ).withColumns(
        {
            "first": F.greatest("start", F.lit(start)),
            "end": F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)),
        }
    )
    overlapping = candidates.filter(F.col("first") < F.col("end"))
    return overlapping.mapInArrow(decompress_range, "start BIGINT, id_bytes BINARY")
