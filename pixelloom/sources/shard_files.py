"""I/O for shard files, named like ``train-00000012-images.idx`` or ``...-labels.idx.gz``.

A delivery service may prefix a file name with its arrival time in epoch microseconds, followed by
an underscore. Without that prefix, the file's modification time is used as its arrival time.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.errors import MissingInputError
from pixelloom.sources.folders import (
    exists,
    make_folder,
    small_files_session,
    file_stream_options,
)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# Matches the hidden and temporary paths that Spark also ignores.
_HIDDEN_FILE_PATTERN = r"(^|/)[._]|\._COPYING_$"
_TIMESTAMP_PREFIX_PATTERN = r"^(-?\d+)_"
_SHARD_NAME_PATTERN = r"^([a-z]+)-(-?\d+)-(images|labels)\.idx(?:\.gz)?$"
# Unsharded IDX datasets are conventionally published as four files, where "t10k" is the test split.
_UNSHARDED_NAME_PATTERN = r"^(train|t10k)-(images|labels)[-.]idx[13]-ubyte"


def _parse_file_names(
    files_df: DataFrame, name_column: str = "_metadata.file_name"
) -> DataFrame:
    """Parse split, shard and kind from file names; all are null if the name does not match."""
    file_name = F.regexp_replace(name_column, _TIMESTAMP_PREFIX_PATTERN, "")
    sharded_name = F.regexp_replace(file_name, _UNSHARDED_NAME_PATTERN, "$1-0-$2.idx")
    normalized = F.regexp_replace(sharded_name, "^t10k-", "test-")
    split, shard, kind = (
        F.nullif(F.regexp_extract(normalized, _SHARD_NAME_PATTERN, i), F.lit(""))
        for i in (1, 2, 3)
    )
    prefix_ts = F.timestamp_micros(
        F.regexp_extract(name_column, _TIMESTAMP_PREFIX_PATTERN, 1).try_cast("bigint")
    )
    return files_df.select(
        file_name.alias("file_name"),
        split.alias("split"),
        shard.try_cast("bigint").alias("shard"),
        kind.alias("kind"),
        "content",
        F.coalesce(prefix_ts, "modificationTime").alias("arrived_at"),
    )


def read_shard_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the non-empty files under ``directory`` as ``shard_files`` rows."""
    if not exists(spark, directory):
        raise MissingInputError(f"there is no folder {directory}")
    reader = small_files_session(spark).read.format("binaryFile")
    return _parse_file_names(
        reader.option("recursiveFileLookup", True).load(str(directory))
    )


def _arrow_uri(spark: SparkSession, directory: str) -> str:
    return make_folder(spark, directory).replace("s3a://", "s3://", 1)


def empty_shard_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the zero-byte files, which Spark's file sources skip, as rows with null content.

    Executors list the directory, then its subdirectories in parallel, and emit only empty files.
    """
    uri = _arrow_uri(spark, directory)

    def list_empty(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for subdir in batch["path"].filter(batch["is_folder"]).to_pylist():
                selector = FileSelector(
                    posixpath.join(root, subdir), recursive=recursive
                )
                entries = [
                    {
                        "path": posixpath.relpath(entry.path, root),
                        "is_folder": not entry.is_file,
                    }
                    for entry in file_system.get_file_info(selector)
                    if not entry.size
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    root_df = spark.range(0, 1, 1, 1).selectExpr("'' AS path", "true AS is_folder")
    schema = "path STRING, is_folder BOOLEAN"
    n_partitions = spark.sparkContext.defaultParallelism
    top_level_df = root_df.mapInArrow(partial(list_empty, False), schema).repartition(
        n_partitions
    )
    empty_files_df = top_level_df.mapInArrow(partial(list_empty, True), schema).filter(
        ~F.col("is_folder") & ~F.col("path").rlike(_HIDDEN_FILE_PATTERN)
    )
    named_df = empty_files_df.selectExpr(
        "substring_index(path, '/', -1) AS name",
        "CAST(NULL AS BINARY) AS content",
        "CAST(NULL AS TIMESTAMP) AS modificationTime",
    )
    return _parse_file_names(named_df, "name")


def stream_shard_files(
    spark: SparkSession, directory: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream non-empty files as they arrive under ``directory``."""
    reader = (
        small_files_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    df = _parse_file_names(
        reader.options(**file_stream_options(batch_bytes)).load(str(directory))
    )
    # Use a global temp view to bind the source to the caller's session, so its listeners see the query.
    view_name = f"shard_files_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def shard_file_name(stamped: bool = False) -> Column:
    """Build a file name that parses back to the same ``shard_files`` row."""
    suffix = F.when(F.col("file_name").endswith(".gz"), ".gz").otherwise("")
    name = F.format_string("%s-%08d-%s.idx%s", "split", "shard", "kind", suffix)
    return F.concat_ws("_", F.unix_micros("arrived_at"), name) if stamped else name


def write_shard_files(
    df: DataFrame, directory: str, name: Column | None = None
) -> None:
    """Write ``shard_files`` rows as files from the executors. Null content yields an empty file.

    Each file is written to a hidden temporary path and then renamed, so retried tasks and readers
    never see a partial file.
    """
    uri = _arrow_uri(df.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [posixpath.join(root, path) for path in batch["name"].to_pylist()]
            for parent in set(map(posixpath.dirname, paths)):
                file_system.create_dir(parent)
            for path, content in zip(paths, batch["content"]):
                temp_path = posixpath.join(
                    posixpath.dirname(path), f".{uuid.uuid4().hex}"
                )
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_py() or b"")
                file_system.move(temp_path, path)
            yield batch.select(["name"])

    named_df = df.select(
        (shard_file_name() if name is None else name).alias("name"), "content"
    )
    named_df.mapInArrow(write_partition, "name STRING").write.format("noop").mode(
        "append"
    ).save()
