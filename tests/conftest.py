import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pixelloom.sources.catalog import Catalog
from tests.support.odd_data import write_edge_case_tables

# Tests run many tiny jobs that are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Shared local SparkSession.

    Its time zone has a DST transition within the test data, which must not affect results.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Generated tables with just over 1,000 valid training examples."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Generated tables with over 10,000 valid training examples."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small tables of edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd") / "with space")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Tables with models and class names but no examples, messages or requests."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def odd(spark, odd_dir) -> Catalog:
    return Catalog(spark, odd_dir)


@pytest.fixture
def sample(spark, sample_dir) -> Catalog:
    return Catalog(spark, sample_dir)
