"""Shared fixtures: one local session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import checkpoint_root, local_session


def data_root(scale: str) -> str:
    """Folder of the tables at one scale, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    if not checkpoint_root(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")
