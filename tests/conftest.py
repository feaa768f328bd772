import os
from pathlib import Path

import pytest

from planledger.session import build_session
from planledger.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("extreme"), seed=2, extreme=True
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.trial(spark)
