import os
from pathlib import Path

import pytest

from clickprep.session import session_builder
from clickprep.sources.warehouse import create_scratch_database


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder of input tables in TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The inputs are tiny, so startup and scheduling overhead dominate the runtime.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=vfork "
            f"-Dderby.stream.error.file={temp_dir / 'derby.log'}"
        ),
    }
    session = (
        session_builder("tests").master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request) -> str:
    """Return the directory containing the sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture
def database(spark) -> str:
    return create_scratch_database(spark)
