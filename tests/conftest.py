import os
from pathlib import Path

import pytest

from tests.odd_archive import generate_edge_case_tables, write_archive
from threadflow.session import open_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = open_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so small inputs use all shuffle partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
