import os

import pytest

from perfdelta.session import build_session
from perfdelta.sources.folders import CHECKPOINT_DIR_CONF
from tests.odd_catalog import write_edge_case_catalog

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        LOCAL_SETTINGS | {CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Path to a sample catalog with 1,000 commits."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Path to a sample catalog with enough commits to evaluate a model."""
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Path to a small catalog covering every edge case the jobs must handle."""
    return write_edge_case_catalog(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
