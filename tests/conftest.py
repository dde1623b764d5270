import os
from pathlib import Path

import pytest

from plaintscope.runtime.session import get_session
from plaintscope.sources.catalog import SCHEMAS
from tests.builders import write_input
from tests.odd_tables import write_edge_case_tables

# Force small tables through the large-scale code paths: disable broadcast joins, lower the hot key
# threshold, and keep sorted data split across many partitions.
LARGE_SCALE_SETTINGS = {
    "spark.plaintscope.maxBroadcastBytes": "0",
    "spark.plaintscope.hotKeyRows": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = spark.conf.getAll
    changed_keys = set()

    def apply_settings(settings):
        changed_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in changed_keys:
        if key in original_settings:
            spark.conf.set(key, original_settings[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture(scope="session")
def tiny_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_input(data_dir, name, [])
    return str(data_dir)
