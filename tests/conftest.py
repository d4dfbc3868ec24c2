"""Shared fixtures for the Spark session and market data directories."""

import os

import pytest

from barloom.session import build_session
from tests import markets
from tests.rough_market import generate_fuzzed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Inputs are tiny, so small memory pages and fast JIT compilation speed up the tests.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def get_data_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="session")
def small_market():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_market():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_market():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory):
    return markets.write(tmp_path_factory.mktemp("odd"), markets.build_dirty_tables())


@pytest.fixture(scope="session")
def rough_market(tmp_path_factory):
    return markets.write(
        tmp_path_factory.mktemp("rough"), generate_fuzzed_tables(seed=0)
    )


@pytest.fixture(scope="session")
def market_without_history(tmp_path_factory):
    tables = markets.build_dirty_tables() | {"daily_bars": [], "training_samples": []}
    return markets.write(tmp_path_factory.mktemp("unstarted"), tables)


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    # Appending metrics fails without an existing dated row, so seed that table with one.
    tables = {
        "ticker_metrics": [("A", markets.make_date(0), 1.0)],
        "net_weights": markets.weight_rows(),
    }
    return markets.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
