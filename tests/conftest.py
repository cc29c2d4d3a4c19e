"""Shared fixtures: one local session, the test-data folder, and DuckDB comparisons."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from kestrel.session import build_session
from kestrel.sources.schemas import TABLES


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (no default: it must be given)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="kestrel-tests")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_rows(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v)) for v in value.toArray())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(spark_df, sql: str, base_dir: str, ordered: bool = False) -> None:
    got = normalise([tuple(r) for r in spark_df.collect()], ordered)
    want = normalise(duck_rows(sql, base_dir), ordered)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
