"""Shared fixtures: one Spark session per test run, the test tables folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest


def _tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tables_root() -> str:
    return _tables_root()


@pytest.fixture(scope="session")
def spark():
    from blockstats.session import build_session

    scratch = tempfile.mkdtemp(prefix="blockstats-tests-")
    session = build_session(
        "local[8]", 8, "blockstats-tests",
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="blockstats-case-")
