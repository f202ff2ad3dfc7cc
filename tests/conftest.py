"""Shared fixtures: one local Spark session and DuckDB over the test tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from lakekit.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakekit-test-")
    session = local_session(
        "lakekit-tests",
        cores="*",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``data_dir`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for fname in sorted(os.listdir(data_dir)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, fname)}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 4))
        if isinstance(v, (int, bool)):
            return (1, v)
        if isinstance(v, tuple):
            return (2, tuple(part(x) for x in v))
        return (3, str(v))

    return tuple(part(v) for v in row)


def assert_rows_equal(got, want, ordered: bool = False):
    """Equal as lists (``ordered``) or multisets of rows, floats within 1e-9 relative."""
    if not ordered:
        exact_missing = Counter(want) - Counter(got)
        exact_extra = Counter(got) - Counter(want)
        if not exact_missing and not exact_extra:
            return
        got = sorted(exact_extra.elements(), key=_sort_key)
        want = sorted(exact_missing.elements(), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"first differences (got, expected): {bad[:3]}"


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False):
    """The Spark result equals DuckDB's answer to ``sql`` over the same tables."""
    got = spark_rows(df)
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert_rows_equal(got, want, ordered)
