import os
from pathlib import Path

import pytest

from fraudmart.operators.slices import MIN_SLICE_ROWS_SETTING
from fraudmart.session import build_session
from fraudmart.warehouse.store import Warehouse
from tests.support.odd_bank import write_odd_bank


@pytest.fixture(scope="session")
def spark():
    """Build a session that slices even small groups, so tests exercise the slicing code."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            MIN_SLICE_ROWS_SETTING: "16",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    return write_odd_bank(tmp_path_factory.mktemp("odd_bank"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "ware house")
