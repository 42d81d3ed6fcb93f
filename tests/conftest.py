"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from coverline.operators.skew import MIN_HOT_ROWS_CONF
from coverline.session import build_session, use_default_settings
from tests import unruly
from tests.building import Folder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The optimising JIT compiler is not worth its overhead for thousands of short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def unruly_league(spark, tmp_path_factory):
    return unruly.populate_tables(
        Folder(spark, tmp_path_factory.mktemp("unruly")), seed=1
    ).path


@pytest.fixture
def folder(spark, tmp_path):
    """Create a data directory with all nine tables empty."""
    return Folder(spark, tmp_path)


@pytest.fixture
def split_hot_keys(spark):
    """Disable the minimum row count, so hot keys are detected by their fraction of rows alone."""
    with use_default_settings(spark, {MIN_HOT_ROWS_CONF: "0"}):
        yield
