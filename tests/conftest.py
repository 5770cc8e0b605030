import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimtide.runtime.session import SETTINGS
from claimtide.sources.lake import Lake
from tests import awkward_data

# The JVM's optimizing JIT compiler and Spark's large memory pages are not worth the overhead for thousands of tiny jobs.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a time zone far from UTC, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS | TEST_SPARK_CONF)
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample claim tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with ties, nulls and malformed input."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
