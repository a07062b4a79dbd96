"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from promptframe.session import create_arrow_dataframe, create_local_session
from promptframe.workspace import create_temp_namespace

# Pickle test-defined clients by value so they are shipped to executors like the library code.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_data(request, data_root) -> str:
    """Return the directory of the standard datasets or their copy with extra nulls and duplicates."""
    data_dir = data_root / request.param
    if request.param == "odd" and not data_dir.is_dir():
        pytest.skip("TEST_DATA_DIR has no odd copy")
    return str(data_dir)


@pytest.fixture
def namespace(spark) -> str:
    return create_temp_namespace(spark, "test")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, *rows: create_arrow_dataframe(spark, rows, schema)
