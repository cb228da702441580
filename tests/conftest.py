"""The Spark session and the input tables that the tests share."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import chunkmill
from chunkmill.cluster import BROADCAST_SETTING
from tests.plain import ExpectedResults
from tests.tables import add_rows, assert_rows_equal, make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The tests are many short jobs, which spend their time on planning and compiling.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.executorEnv.PYTHONPATH", str(Path(chunkmill.__file__).parent.parent)
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Changes session settings for the length of one test."""
    with ExitStack() as undo:

        def change(name, value):
            spark.conf.set(name, value)
            undo.callback(spark.conf.unset, name)

        yield change


@pytest.fixture
def no_broadcasts(configure):
    """Makes every table count as too large to broadcast."""
    configure(BROADCAST_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def sample(sample_dir):
    return ExpectedResults(sample_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return add_rows(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def odd(odd_dir):
    return ExpectedResults(odd_dir)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def check_on_odd_rows(spark, odd_dir, odd):
    """Runs a job on the odd tables and compares it with its plain Python version."""

    def check(job, **options):
        expected = list(getattr(odd, job.__name__)())
        assert expected
        assert_rows_equal(job(spark, odd_dir, **options), expected)

    return check
