"""Shared fixtures: one local session, the table folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from hoptime.session import build_session

TABLES = ["feed_polls", "vehicle_sightings", "segment_history", "tracker_state", "travel_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """``sf0.001`` and the like live under TEST_DATA_DIR; ``odd`` is the small
    copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hoptime-test-"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, con, sql: str) -> None:
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(want)
    assert got == want
