"""Shared fixtures for the Spark session and sample data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sojourn.operators.grouping import MIN_HOT_ROWS_CONF
from sojourn.session import build_session
from tests.build import session_conf


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """Return the path to extracts large enough to exercise every business rule."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default configuration, and again with hot-key splitting forced.

    The second run treats every key with more than one task's share of the rows as hot.
    """
    with session_conf(
        spark, {MIN_HOT_ROWS_CONF: "1"} if request.param == "split keys" else {}
    ):
        yield
