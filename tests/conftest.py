"""Fixtures for the shared Spark session, two data snapshots, and a per-test warehouse and landing folder."""

import os
import uuid
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.landing import LandingFolder
from skyledger.sources.warehouse import Warehouse
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Tests run each plan once on a few rows, so high parallelism and the optimizing JIT only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        # A time zone with DST exposes code that converts naive timestamps through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def snapshot_dir() -> Path:
    """Return the path to a realistically sized snapshot."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_snapshot_dir(tmp_path_factory) -> Path:
    """Write a small snapshot with many edge-case rows and return its path."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid.uuid4().hex}_"
    )


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, str(tmp_path / "landing"))
