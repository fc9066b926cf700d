import os
from pathlib import Path

import pytest

from servicebay import build_session
from tests.odd_data import fuzz_tables
from tests.support import read_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> Path:
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def large(data_dir) -> Path:
    return data_dir / "sf0.1"


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **fuzz_tables(read_tables(small))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with a 1-byte broadcast threshold to force the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session
