"""Shared fixtures: one local Spark session, the test data folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from gridmart.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridmart-tests-")
    session = build_session(
        "local[4]",
        app_name="gridmart-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copies of the feeds with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v))
                 for v in row)


def assert_same_rows(actual_rows, expected_rows, columns, rel=1e-9, abs_tol=1e-9):
    """Multiset equality of two row lists, doubles compared with tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, (col, ra, re_)
                if va is not None:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)
