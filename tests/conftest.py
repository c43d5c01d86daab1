from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from spanwright.session import build_session

    session = build_session("local[8]", app_name="spanwright-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spanwright-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def warehouse(spark):
    """A fresh warehouse folder for jobs that write tables."""
    path = tempfile.mkdtemp(prefix="spanwright-warehouse-")
    spark.conf.set("spanwright.warehouse.dir", path)
    yield path
    spark.conf.unset("spanwright.warehouse.dir")
