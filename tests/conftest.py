import os

import pytest
from pyspark.sql import SparkSession

from lexmill.plans.joins import BROADCAST_LIMIT_SETTING
from tests.odd_rows import copy_with_edge_case_rows

pytest.register_assert_rewrite("tests.comparison", "tests.faults")


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder of TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the directory of unmodified sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def odd_data_dir(data_dir, tmp_path_factory):
    """Return a directory of the sample tables with edge-case rows added."""
    return copy_with_edge_case_rows(data_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def limit_broadcast(spark):
    """Yield a function that sets the broadcast threshold, in bytes, until the test ends."""
    yield lambda size_bytes: spark.conf.set(BROADCAST_LIMIT_SETTING, str(size_bytes))
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, limit_broadcast):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        limit_broadcast(0)
