import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from emberline.session import MIN_BLOCK_ROWS, build_session
from emberline.sinks.tables import AppendTable, KeyedTable
from emberline.streaming.runner import Run
from tests import odd_tables


@pytest.fixture(scope="session")
def base_session(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # Test inputs are too small to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "FATAL",
    }
    session = build_session("emberline tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def spark(base_session) -> SparkSession:
    """Return an isolated session so that settings and views do not leak between tests."""
    return base_session.newSession()


@pytest.fixture(params=["whole keys", "split keys"])
def any_blocks(request, spark) -> SparkSession:
    """Run a test twice: without key splitting, and with blocks small enough to split every hot key."""
    if request.param == "split keys":
        spark.conf.set(MIN_BLOCK_ROWS, 3)
    return spark


@pytest.fixture
def run(spark, tmp_path) -> Run:
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture
def table(tmp_path):
    """Return a factory that opens a test table by name: keyed if keys are given, otherwise append-only."""
    return lambda name, *keys: (
        KeyedTable(str(tmp_path / name), keys)
        if keys
        else AppendTable(str(tmp_path / name))
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the stored tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd-tables")
    odd_tables.write_all(output_dir)
    return str(output_dir)
