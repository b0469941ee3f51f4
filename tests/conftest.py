"""Shared fixtures: one local Spark session, scratch folders and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from starhouse.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = build_session("starhouse-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-case-")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
