"""Shared pytest fixtures."""

import os

import pytest

from lendscope import build_session
from tests.builders import write_market
from tests.odd_market import edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "lendscope-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty"))
