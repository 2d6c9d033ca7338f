import os
from pathlib import Path

import pytest

from rowtide.operators.skew import MIN_ROWS_PER_SPLIT_CONF
from rowtide.runtime import build_session
from rowtide.sources.keyed_table import KEYS_PER_RANGE_SETTING
from tests.awkward_shop import write_edge_case_shop
from tests.support import write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with DST. Results must not depend on the session time zone."""
    session = build_session(
        "rowtide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark):
    """A session that forces hot-key splitting, salting and narrow key ranges on small tables."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_PER_SPLIT_CONF, "2")
    session.conf.set(KEYS_PER_RANGE_SETTING, "64")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
