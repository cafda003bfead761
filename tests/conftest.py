import os
from pathlib import Path

import pytest

from fleetbell.session import build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks once. The non-UTC time zone catches results that depend on it."""
    conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("fleetbell tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample fleets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def fleet(tmp_path_factory):
    """Return a factory that writes tables to a new directory and returns its path. Omitted tables are written empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
