from __future__ import annotations

import pytest

from hexloom.operators import trajectories
from hexloom.session import build_session
from tests.world import build_test_dataset, write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a non-UTC time zone to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "256k",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def world(tmp_path_factory) -> str:
    """Write small input tables covering many edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("world"), build_test_dataset())


@pytest.fixture
def small_slices(monkeypatch):
    """Force short trajectories to be split the way long ones are on production data."""
    monkeypatch.setattr(trajectories, "MIN_SLICE_PINGS", 1)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
