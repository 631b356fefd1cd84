"""Crash-safe tables for job output.

A commit is a regular Spark write to a hidden staging directory that is renamed on completion.
Readers never see partial output, and the previous result stays readable while the next is written.
Rewriting an existing version is a no-op, which makes restarts safe. Each table supports one writer
at a time.

Obsolete commits are deleted if this application wrote them. Those from earlier runs are archived
in the hidden ``_superseded`` directory for their owner to inspect or delete. Other files in a
table's directory are never modified.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from pixelloom.errors import MissingInputError, StaleOutputError
from pixelloom.sources.folders import (
    exists,
    hadoop_path,
    join_path,
    list_names,
    make_folder,
    move,
)

CLEAN = "clean"
QUARANTINE = "quarantine"

_ARCHIVE = "_superseded"
# Hidden directory in each commit with one empty marker file per write, named by version and run ID.
_STAMP = "_commit"
_PATCHES = "_patches"
_THIS_RUN = uuid.uuid4().hex


def _select(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns, avoiding ``select``'s dozen JVM calls per column in every micro-batch."""
    return df.selectExpr([f"`{column}`" for column in columns])


class Table:
    """A directory of versioned commits. Subclasses define how commits combine into the table."""

    # Prefix of commit directory names, which readers use to detect the table type.
    unit: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **write_options: object,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if self.unit in self.schema.names:
            raise ValueError(
                f"the column name {self.unit!r} is taken by the table's folders"
            )
        self._partition_by = list(partition_by)
        self._file_format = file_format
        self._write_options = write_options

    def has(self, version: int) -> bool:
        return exists(self.spark, join_path(self._folder(version), "_SUCCESS"))

    def last_number(self, before: int | None = None) -> int | None:
        return next((version for version, _ in self._finished(before)), None)

    def next_number(self) -> int:
        latest_version = self.last_number()
        return 0 if latest_version is None else latest_version + 1

    def exists(self) -> bool:
        return self.last_number() is not None

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given or next version unless it exists, and read that commit back."""
        return self._load([self.write(df, version)])

    def write(self, df: DataFrame, version: int | None = None) -> str:
        """Write like ``commit``, but return the commit directory without listing its files."""
        version = self.next_number() if version is None else version
        if not self.has(version):
            staging_dir = join_path(self.path, f"_unfinished-{uuid.uuid4().hex}")
            (
                _select(df, self.schema.names)
                .write.format(self._file_format)
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
                .save(
                    staging_dir,
                    partitionBy=self._partition_by or None,
                    **self._write_options,
                )
            )
            self._stamp(staging_dir, version)
            self._publish(staging_dir, version)
        return self._folder(version)

    def _stamp(self, commit_dir: str, version: int) -> None:
        marker_path = join_path(commit_dir, _STAMP, f"{version}-{_THIS_RUN}")
        file_system, path = hadoop_path(self.spark, marker_path)
        file_system.createNewFile(path)

    def _folder(self, version: int) -> str:
        return join_path(self.path, f"{self.unit}={version:010d}")

    def _publish(self, staging_dir: str, version: int) -> None:
        # Where rename is implemented as a copy, a crash can leave a partial directory behind.
        self._retire(self._folder(version))
        move(self.spark, staging_dir, self._folder(version))

    def _retire(self, commit_dir: str, *subdirs: str) -> None:
        """Delete a commit or its subdirectory if only this run wrote it; otherwise archive it."""
        directory = join_path(commit_dir, *subdirs)
        file_system, path = hadoop_path(self.spark, directory)
        if not file_system.exists(path):
            return
        markers = list_names(self.spark, join_path(commit_dir, _STAMP))
        if markers and all(marker.endswith(_THIS_RUN) for marker in markers):
            file_system.delete(path, True)
        else:
            make_folder(self.spark, join_path(self.path, _ARCHIVE))
            move(
                self.spark, directory, join_path(self.path, _ARCHIVE, uuid.uuid4().hex)
            )

    def retire(self, versions: Iterable[int]) -> None:
        """Delete or archive commits that are no longer needed for reads or recovery."""
        for version in versions:
            self._retire(self._folder(version))

    def _finished(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield (version, directory) of completed commits, latest first, below ``before`` if set."""
        upper_bound = math.inf if before is None else before
        for name in reversed(list_names(self.spark, self.path)):
            match = re.fullmatch(rf"{self.unit}=(\d{{10}})", name)
            if match and int(match[1]) < upper_bound and self.has(int(match[1])):
                yield int(match[1]), join_path(self.path, name)

    def _load(self, commit_dirs: Sequence[str], with_commit: bool = False) -> DataFrame:
        stored_schema = StructType(
            [*self.schema.fields, StructField(self.unit, StringType())]
        )
        if commit_dirs:
            reader = self.spark.read.format(self._file_format).schema(stored_schema)
            base_path = (
                self.path if with_commit or len(commit_dirs) > 1 else commit_dirs[0]
            )
            df = reader.option("basePath", base_path).load(list(commit_dirs))
        else:
            nulls = [
                f"CAST(NULL AS {field.dataType.simpleString()})"
                for field in stored_schema
            ]
            df = (
                self.spark.range(0)
                .selectExpr(nulls)
                .toDF(*stored_schema.names)
                .limit(0)
            )
        return _select(df, stored_schema.names if with_commit else self.schema.names)


class _OverwriteTable(Table):
    """A table that is fully overwritten by each commit."""

    def read(self) -> DataFrame:
        return self._load([self.newest_folder()])

    def newest_folder(self) -> str:
        latest_commit = next(self._finished(), None)
        if latest_commit is None:
            raise MissingInputError(f"nothing has been saved completely at {self.path}")
        return latest_commit[1]

    def read_before(self, version: int | None = None) -> DataFrame:
        """Read the commit preceding the given or next version; empty if there is none."""
        previous_commit = next(self._finished(before=version), None)
        return self._load([previous_commit[1]] if previous_commit else [])


class SnapshotTable(_OverwriteTable):
    """A result whose content always lies in the folder ``snapshot=current``, for any tool to read.

    While the folders are swapped, and after a stop at that moment, ``read`` gives the old content.
    """

    unit = "snapshot"

    def has(self, version: int) -> bool:
        return self._number_in(self._folder(version)) == version

    def _folder(self, version: int | None = None) -> str:
        return join_path(self.path, f"{self.unit}=current")

    @property
    def _outgoing(self) -> str:
        return join_path(self.path, _ARCHIVE, "outgoing")

    def _number_in(self, commit_dir: str) -> int | None:
        markers = list_names(self.spark, join_path(commit_dir, _STAMP))
        is_complete = markers and exists(self.spark, join_path(commit_dir, "_SUCCESS"))
        return (
            max(int(marker.partition("-")[0]) for marker in markers)
            if is_complete
            else None
        )

    def _finished(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        for commit_dir in (self._folder(), self._outgoing):
            version = self._number_in(commit_dir)
            if version is not None and (before is None or version < before):
                yield version, commit_dir

    def _publish(self, staging_dir: str, version: int) -> None:
        current_dir = self._folder()
        backup_dir = self._outgoing
        if self._number_in(current_dir) is not None:
            self._retire(backup_dir)
            make_folder(self.spark, join_path(self.path, _ARCHIVE))
            move(self.spark, current_dir, backup_dir)
        super()._publish(staging_dir, version)
        self._retire(backup_dir)


class RangePartitionedTable(SnapshotTable):
    """Examples partitioned by split and ``pos`` range; updates rewrite only affected partitions.

    Rewritten partitions are committed together as a hidden patch and then moved into place. If the
    moves are interrupted, ``read`` returns the new data and ``settle`` completes them.
    """

    range_bits = 20
    # Range IDs wrap around to bound the partition count when positions are widely scattered.
    max_ranges = 4096
    _range: ClassVar[list[str]] = ["split", "pos_range"]

    def __init__(self, spark: SparkSession, path: str, schema: str):
        data_schema = StructType.fromDDL(schema)
        partition_schema = StructType.fromDDL("split STRING, pos_range BIGINT")
        extra_fields = [
            field for field in partition_schema if field.name not in data_schema.names
        ]
        stored_schema = StructType([*data_schema, *extra_fields])
        super().__init__(spark, path, stored_schema, self._range)
        self._declared = data_schema.names
        self._patches = AppendTable(
            spark, join_path(path, _PATCHES), stored_schema, self._range
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "pos_range", F.pmod(F.shiftright("pos", self.range_bits), self.max_ranges)
        )

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the whole table, shuffling once so that each partition has few files."""
        self.settle()
        self.write(self._with_range(df).hint("rebalance", *self._range), version)
        return self.read()

    def _stored(self) -> DataFrame:
        snapshot_df = super().read()
        if not self._patches.exists():
            return snapshot_df
        patch_df = self._patches.read()
        patched_ranges_df = F.broadcast(patch_df.select(self._range).distinct())
        return snapshot_df.join(
            patched_ranges_df, self._range, "left_anti"
        ).unionByName(patch_df)

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the partitions that contain the keys in ``around``."""
        df = self._stored()
        if around is not None:
            partition_key = F.concat_ws("/", *self._range)
            partitions = (
                self._with_range(around).select(partition_key).distinct().collect()
            )
            df = df.where(partition_key.isin([value for [value] in partitions]))
        return _select(df, self._declared)

    def replace_ranges(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self._patches.write(self._with_range(rows), self.next_number())
        self.settle()

    def settle(self) -> None:
        """Apply any committed patch to the snapshot. Writers call this before reading."""
        for version, patch in self._patches._finished():
            current = self._folder()
            for split in self._subfolders(patch):
                make_folder(self.spark, join_path(current, split))
                for name in self._subfolders(join_path(patch, split)):
                    self._retire(current, split, name)
                    move(
                        self.spark,
                        join_path(patch, split, name),
                        join_path(current, split, name),
                    )
            self._stamp(current, version)
            self._patches.retire([version])

    def _subfolders(self, directory: str) -> list[str]:
        return [name for name in list_names(self.spark, directory) if "=" in name]


class StateTable(_OverwriteTable):
    """State persisted between micro-batches. The previous commit is retained for recovery."""

    unit = "state"

    def _publish(self, staging_dir: str, version: int) -> None:
        super()._publish(staging_dir, version)
        self.retire(
            [old_version for old_version, _ in self._finished(before=version)][1:]
        )


class AppendTable(Table):
    """A table where each commit appends rows."""

    unit = "append"

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read all rows, or only those from the given commits."""
        if versions is None:
            return self._load([commit_dir for _, commit_dir in self._finished()])
        requested = sorted(set(versions))
        if missing := [version for version in requested if not self.has(version)]:
            raise MissingInputError(f"{self.path} lacks commits {missing}")
        return self._load([self._folder(version) for version in requested])


class UpsertTable(Table):
    """A merge-on-read table where each commit upserts rows by key and stores only those rows.

    Every ``fold_every``-th commit is compacted into a full snapshot to bound merge work on read.
    """

    unit = "upsert"
    fold_every = 32

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def commit(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must contain at most one row per key."""
        version = self.next_number() if version is None else version
        rows = rows.select(*self.schema.names)
        if version > 0 and version % self.fold_every == 0:
            rows = self._overlay(self.read(before=version), rows)
        return super().commit(rows, version)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest data, or the data before a version, optionally filtered to ``keys``."""
        base_dirs, delta_dirs = [], []
        for version, commit_dir in self._finished(before):
            if version % self.fold_every == 0:
                base_dirs.append(commit_dir)
                break
            delta_dirs.append(commit_dir)
        base_df, delta_df = self._load(base_dirs), self._load(
            delta_dirs, with_commit=True
        )
        if keys is not None:
            base_df, delta_df = (
                df.join(keys, self.key, "left_semi") for df in (base_df, delta_df)
            )
        if len(delta_dirs) > 1:
            delta_df = self._newest_per_key(delta_df)
        return (
            self._overlay(base_df, delta_df.drop(self.unit)) if delta_dirs else base_df
        )

    def _publish(self, staging_dir: str, version: int) -> None:
        super()._publish(staging_dir, version)
        if version % self.fold_every == 1:
            self.retire(
                [old_version for old_version, _ in self._finished(before=version - 1)]
            )

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in self.schema.names if name not in self.key))
        latest_df = rows.groupBy(self.key).agg(
            F.max_by(values, self.unit).alias("newest")
        )
        return latest_df.select(*self.key, "newest.*")

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        df = base_df.join(delta_df.select(self.key), self.key, "left_anti").unionByName(
            delta_df
        )
        return df.select(self.schema.names)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return SnapshotTable(rows.sparkSession, path, rows.schema, partition_by).commit(
        rows
    )


def save_with_quarantine(
    rows: DataFrame, path: str, is_clean: Column
) -> tuple[DataFrame, DataFrame]:
    """Write a clean table and a quarantine table in a single pass, and read both back.

    They are the ``verdict=clean`` and ``verdict=quarantine`` partitions of one commit, so they are
    always consistent with each other and can be read independently.
    """
    verdict = F.when(is_clean, CLEAN).otherwise(QUARANTINE)
    saved_df = save_table(rows.withColumn("verdict", verdict), path, ["verdict"])
    clean_df, quarantine_df = (
        saved_df.where(F.col("verdict") == value).drop("verdict")
        for value in (CLEAN, QUARANTINE)
    )
    return clean_df, quarantine_df


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a learning curve, without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def content_digest(rows: DataFrame) -> str:
    """Compute a checksum of all values, independent of row order, in a single pass."""
    count, hash_sum = rows.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))
    ).first()
    return f"{count} rows hashing to {hash_sum}"


def check_or_record_origin(spark: SparkSession, output: str, origin: str) -> None:
    """Record the provenance of ``output``, or raise if it differs from the one already recorded."""
    table = SnapshotTable(spark, join_path(output, "origin"), "origin STRING")
    if not table.exists():
        table.commit(small_table(spark, [(origin,)], "origin STRING"))
    elif table.read().first().origin != origin:
        raise StaleOutputError(
            f"{output} was made from other models or data; name a new output"
        )


def read_table(
    spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
) -> DataFrame:
    """Read any job's table, or plain Parquet, with a given schema. Upsert tables need ``key``."""
    if not exists(spark, path):
        raise MissingInputError(f"no table at {path}")
    names = list_names(spark, path)
    if _PATCHES in names:
        return RangePartitionedTable(spark, path, schema).read()
    prefixes = {name.partition("=")[0] for name in names if "=" in name}
    if not prefixes and _ARCHIVE in names:
        prefixes = {SnapshotTable.unit}
    if UpsertTable.unit in prefixes:
        if not key:
            raise ValueError(f"{path} is kept by upserts; name its key")
        return UpsertTable(spark, path, schema, key).read()
    for table_class in (SnapshotTable, StateTable, AppendTable):
        if table_class.unit in prefixes:
            return table_class(spark, path, schema).read()
    return spark.read.schema(schema).parquet(str(path))
