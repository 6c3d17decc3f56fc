import os
from pathlib import Path

import pytest

from dealcast.session import create_session
from tests import market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_data():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return market.write_tables(
        tmp_path_factory.mktemp("messy"), market.generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return market.write_tables(tmp_path_factory.mktemp("empty"), {})
