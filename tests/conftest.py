"""Shared Spark session for the tests: local, UTC, web UI off, small shuffles."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pitboss.session import build_session

    session = build_session(master="local[4]", app_name="pitboss-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    from oracle import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    from oracle import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    from oracle import data_dir
    return data_dir("odd")
