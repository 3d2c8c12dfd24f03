"""Shared fixtures: one local Spark session per test run."""

from __future__ import annotations

import os

import pytest

from engagekit.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="engagekit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables."""
    return os.environ["TEST_DATA_DIR"]
