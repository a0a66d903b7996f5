import os
from pathlib import Path

import pytest

from tablelab.session import build_session
from tests import odd_tables
from tests.support import add_file


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving, to expose time zone dependencies."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Test queries are tiny, so favour fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write the hand-crafted edge-case tables, each split across two files, and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for make_rows in odd_tables.TABLES:
        for file_index in (0, 1):
            add_file(data_dir, make_rows.__name__, make_rows()[file_index::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for make_rows in odd_tables.TABLES:
        add_file(data_dir, make_rows.__name__, [])
    return str(data_dir)
