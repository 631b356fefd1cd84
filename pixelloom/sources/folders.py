"""Directory operations on any file system accessible to the Spark session."""

from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from pixelloom.errors import InvalidSettingError


def join_path(base_path: str, *parts: str) -> str:
    return "/".join([str(base_path).rstrip("/"), *parts])


def safe_name(name: str) -> str:
    """Escape a user-supplied name into a single, non-hidden path component."""
    if not name:
        raise InvalidSettingError("a name must not be empty")
    escaped = quote(name, safe="")
    return f"%{ord(escaped[0]):02X}{escaped[1:]}" if escaped[0] in "._" else escaped


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    file_system, path = hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    # Fetch all names in one JVM call; a call per entry would take seconds on a long-lived table.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())


def file_stream_options(batch_bytes: int | None) -> dict[str, str]:
    """Return file stream reader options that cap micro-batches at roughly ``batch_bytes``.

    ``maxFileAge`` is raised because by default Spark silently skips files modified more than a week
    before the newest file, which can happen when a file is moved in from elsewhere.
    """
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    return (
        options
        if batch_bytes is None
        else options | {"maxBytesPerTrigger": str(batch_bytes)}
    )


def small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` and defaults tuned for many small files.

    By default Spark runs one listing task per path and estimates a 4 MB open cost per file, so
    thousands of small files produce thousands of nearly empty tasks.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": str(256 << 10),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(8, spark.sparkContext.defaultParallelism)
        ),
    }
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (defaults | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def make_folder(spark: SparkSession, directory: str) -> str:
    """Create ``directory`` if it does not exist and return its fully qualified URI."""
    file_system, path = hadoop_path(spark, directory)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = hadoop_path(spark, source)
    if not file_system.rename(path, hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
