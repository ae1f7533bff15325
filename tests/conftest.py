"""Shared fixtures: one local session per test run and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from tabwright.session import build_session

TABLES = [
    "movies", "ratings", "stores", "store_sales", "houses", "payments", "shots", "messages",
    "series_points", "episode_steps", "baskets", "film_pages", "embeddings",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "tabwright-tests", 8, {
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tw-test-ckpt-"),
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tw-test-wh-"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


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
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.8g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-6):
    """Compare a DataFrame with DuckDB's answer to ``sql`` over the same folder,
    ignoring row order; doubles agree to a relative tolerance."""
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted(rows_of_spark(df), key=_sort_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, cols):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a == b, (c, g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, e)
            elif isinstance(a, tuple) and a and isinstance(a[0], float):
                assert len(a) == len(b)
                for x, y in zip(a, b):
                    assert (x is None and y is None) or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, g, e)
            else:
                assert a == b, (c, g, e)
