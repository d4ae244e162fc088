"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from roomtide.session import build_session
from tests.builders import (
    make_edge_case_model_input,
    make_edge_case_portfolio,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_portfolio() | {"model_input": make_edge_case_model_input()}


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)
