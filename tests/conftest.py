"""Shared fixtures: one local Spark session for the whole run, a scratch
work folder, and the folder of test tables from ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-ckpt-"))
    # Each test run works in its own new folder.
    session.conf.set("marketlens.workdir", tempfile.mkdtemp(prefix="marketlens-test-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)
