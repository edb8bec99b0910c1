"""Shared Spark session for the tests (local mode, small shuffle, private checkpoint folder)."""

from __future__ import annotations

import os

import pytest

from postlens.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("checkpoints")
    session = get_session(
        "local[4]",
        spark__sql__shuffle__partitions="4",
        spark__checkpoint__dir=str(folder),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
