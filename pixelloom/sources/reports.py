"""Prediction reports: UTF-8 text with one line per classified image."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.sources.folders import join_path, small_files_session
from pixelloom.sources.tables import SnapshotTable

# Each directory's lines are partitioned across tasks in ranges of 2 ** _RANGE_BITS positions.
_RANGE_BITS = 14


def _result(spark: SparkSession, data_path: str) -> SnapshotTable:
    return SnapshotTable(
        spark, join_path(data_path, "result"), "line STRING", file_format="text"
    )


def write_report(report: DataFrame, data_path: str) -> None:
    """Overwrite the result table under ``data_path`` with the report's ``line`` column."""
    _result(report.sparkSession, data_path).commit(report)


def read_report(spark: SparkSession, data_path: str) -> DataFrame:
    """Read the report lines from the result table under ``data_path``."""
    return _result(spark, data_path).read()


def report_name(directory: Column) -> Column:
    """Build a short ASCII name for a directory's report: a slug plus a hash for uniqueness."""
    slug = F.substring(F.regexp_replace(directory, "[^A-Za-z0-9]+", "-"), 1, 48)
    return F.concat(slug, F.lit("-"), F.md5(directory))


def write_folder_reports(report: DataFrame, path: str) -> DataFrame:
    """Overwrite all reports with one per ``data_path``; return the report and line columns.

    A small directory's lines go to a single file, while a large one's are written by many tasks.
    """
    spark = small_files_session(report.sparkSession)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = report.select(report_name(F.col("data_path")).alias("report"), "line", "pos")
    table = SnapshotTable(
        spark, path, "line STRING, report STRING", ["report"], file_format="text"
    )
    return table.commit(
        df.repartition(n_partitions, "report", F.shiftright("pos", _RANGE_BITS))
    )
