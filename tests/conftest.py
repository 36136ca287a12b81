"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from venuelens.session import build_session

SQL_DIR = Path(__file__).resolve().parents[1] / "venuelens" / "plans" / "sql"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="venuelens-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="venuelens-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(Path(data_root()) / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(Path(data_root()) / "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    import datetime as dt
    recs = []
    for r in df.collect():
        row = []
        for x in r:
            if isinstance(x, dt.datetime):
                x = pd.Timestamp(x).tz_localize(None) if x.tzinfo is None else pd.Timestamp(x).tz_convert(None)
            row.append(x)
        recs.append(row)
    return rows_of(recs)


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    rel = con.execute(sql)
    recs = []
    for r in rel.fetchall():
        row = []
        for x in r:
            if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                x = pd.Timestamp(x).tz_convert(None)
            elif hasattr(x, "year") and hasattr(x, "hour"):
                x = pd.Timestamp(x)
            row.append(x)
        recs.append(row)
    return rows_of(recs)


def assert_same(spark_df, root: str, sql: str):
    got = spark_rows(spark_df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
