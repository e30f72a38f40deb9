"""Shared fixtures for the Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from keyatlas.session import build_session
from tests.odd_site import EdgeCaseSite, write_site
from tests.support import session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of sample tables, inside TEST_DATA_DIR",
    )
    parser.addoption(
        "--odd-seed", type=int, default=1, help="the seed of the made-up odd tables"
    )
    parser.addoption(
        "--thorough",
        action="store_true",
        help="run every job on empty tables and without broadcasts",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins use the same strategy as on large data."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def folder(data_dir, pytestconfig) -> str:
    return str(data_dir / pytestconfig.getoption("--tables"))


@pytest.fixture(scope="session")
def odd_tables(pytestconfig) -> dict[str, list[tuple]]:
    return EdgeCaseSite(pytestconfig.getoption("--odd-seed")).tables


@pytest.fixture(scope="session")
def odd_folder(odd_tables, tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("empty"), {})
