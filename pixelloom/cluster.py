"""Cluster utilities: shared scratch storage, size-checked broadcasts and concurrent actions."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pixelloom.errors import InvalidModelError, MissingInputError
from pixelloom.sources.folders import hadoop_path, join_path

MAX_SHARED_BYTES = 256 << 20
MAX_CONCURRENT_ACTIONS = 16
SMALL_BATCH_BYTES = 4 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder that executors share"
            )
        root = tempfile.mkdtemp(prefix="pixelloom-")
        register_exit_cleanup(spark, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def register_exit_cleanup(spark: SparkSession, own_folder: str) -> None:
    """Register a scratch directory just created by this application for deletion on exit."""
    fs, path = hadoop_path(spark, own_folder)
    fs.deleteOnExit(path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique location below ``spark.checkpoint.dir``."""
    return join_path(_get_scratch_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, path = hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but uses Parquet for column pruning and accurate size statistics.

    The files are deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, purpose)
    df.write.parquet(scratch_dir)
    register_exit_cleanup(spark, scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few MB for actions in this context; larger rows are sent singly.

    A Python worker buffers several batches at once and retains that memory across later stages, so
    with wide rows its memory would otherwise grow with task size. A limit already configured on the
    session takes precedence.
    """
    if spark.conf.get(_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class ModelBroadcast:
    """Broadcasts model parameters to the executors after validating their serialized size."""

    def __init__(self, spark: SparkSession, value: Any):
        payload = cloudpickle.dumps(value)
        self.n_bytes = len(payload)
        if self.n_bytes > MAX_SHARED_BYTES:
            raise InvalidModelError(
                f"parameters take {self.n_bytes} bytes; at most {MAX_SHARED_BYTES} can be shared"
            )
        self._broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get(self) -> Any:
        """Return a freshly deserialized copy of the value."""
        return pickle.loads(self._broadcast.value["payload"])

    def cached(self) -> Any:
        """Return the cached copy shared by all batches and tasks in this Python worker."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = self.get()
        return cache["value"]

    def release(self) -> None:
        self._broadcast.destroy()
