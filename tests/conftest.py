"""Shared fixtures: one local Spark session and DuckDB views over the landed tables."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["TZ"] = "UTC"
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (sys.path[0], os.environ.get("PYTHONPATH"))))
time.tzset()


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from orderlake.session import build_session
    scratch = tempfile.mkdtemp(prefix="orderlake-tests-")
    session = build_session(
        master="local[8]", app_name="orderlake-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch + "/checkpoints",
               "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base():
    return data_dir("sf0.01")
