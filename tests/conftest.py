"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from quire.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app_name="quire-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def monkeypatch_blocks():
    """Tiny scan blocks for generated landings, so block boundaries are crossed."""
    from quire.operators import ingest

    saved = ingest.SCAN_BLOCK_PAGES
    ingest.SCAN_BLOCK_PAGES = 2
    yield
    ingest.SCAN_BLOCK_PAGES = saved
