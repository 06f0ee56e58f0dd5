"""Shared fixtures for the Spark session and the sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ferryline.operators import contents, joins
from ferryline.session import JOB_SETTINGS
from tests.support import settings

SAMPLE = "sf0.01"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default=SAMPLE, help="which folder in TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(map=JOB_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables(request: pytest.FixtureRequest) -> Path:
    """Return the directory of sample tables for end-to-end query tests."""
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "--tables", SAMPLE
    )


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths on small inputs: no broadcasts, many chunks, salted keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(joins, "CENSUS_SHARE", 1.0)
    monkeypatch.setattr(contents, "MIN_PORTION_BYTES", 400)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with default settings and with the large-table code paths forced."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
