"""Shared fixtures: a local Spark session and scratch folders."""

from __future__ import annotations

import tempfile

import pytest

from geoscore.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="geoscore-tests-")
    session = build_session("geoscore-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": work + "/ckpt"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
