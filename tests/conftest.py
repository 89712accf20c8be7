"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from doorstep.plans.queries import warehouse_build
from doorstep.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=min(os.cpu_count(), 8),
        **{
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with a midnight DST gap in 2017 to check results are time zone independent.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset of a few thousand orders and all their related records."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small tables made up mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def warehouse_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Path to a warehouse built from the sample dataset. Tests must treat it as read-only."""
    target = str(tmp_path_factory.mktemp("warehouse"))
    warehouse_build(spark, sample_dir, target)
    return target
