import os
from pathlib import Path

import pytest

from fiscalake.session import build_session
from fiscalake.sinks.table import Warehouse
from tests.messy import write_messy_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Allow one retry per task, as on a cluster that loses an executor.
    conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, for which the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fiscalake-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_folder(tmp_path_factory.mktemp("messy"), scale=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_messy_folder(tmp_path_factory.mktemp("empty"), scale=0)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
