"""Fixtures shared by all tests."""

import os
from functools import partial
from pathlib import Path

import pytest

from tillsight.operators import joins
from tillsight.session import build_session
from tillsight.sources.tables import inline_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing so that even small shuffles span multiple partitions, as on a cluster."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield spark
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from rows and a schema."""
    return partial(inline_table, spark)


@pytest.fixture
def as_if_huge(scattered, monkeypatch):
    """Lower the join thresholds to force the code paths used for large, skewed data."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 10)
    monkeypatch.setattr(joins, "MIN_MATCHES_PER_TASK", 10)
    return scattered
