"""Shared fixtures: one local Spark session, the data folders, and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from reelhouse.session import local_session

TABLES = [
    "person", "movie", "actor", "director", "oscar", "movie_json", "people_json", "award_json",
    "xml_nodes", "user_lines", "stored_rows", "insert_batch",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="reelhouse-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="reelhouse-test-")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(_norm(tuple(r)) for r in a) == Counter(_norm(tuple(r)) for r in b)


def assert_same_bag(actual: list[tuple], expected: list[tuple]):
    ca = Counter(_norm(tuple(r)) for r in actual)
    ce = Counter(_norm(tuple(r)) for r in expected)
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    assert ca == ce, f"rows differ: {len(actual)} vs {len(expected)}; missing {missing}; extra {extra}"
