"""Shared fixtures: one local session for the whole run, with a fresh
checkpoint folder, and the table folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from dimforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dimforge-tests-")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoint"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="dimforge-run-")
