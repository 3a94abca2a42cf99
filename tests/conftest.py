"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import decimal
import math
import os

import pytest

from vejrlake.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("work"))
    session = build_session("vejrlake-tests", master="local[4]", shuffle_partitions=8, checkpoint_dir=root)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(DATA_ROOT, "odd")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
