"""Shared fixtures: one local Spark session, DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")
MEDIUM = os.path.join(DATA_DIR, "sf0.01")
# Small tables with nulls, repeated rows, repeated keys and differing redeliveries.
ODD = os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="veilink-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("veilink-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("veilink.storage.root", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def no_guessed_broadcast(spark):
    """Plans as for tables too large to be sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_bag(df, con, sql: str, approx: float = 0.0) -> None:
    """The Spark result and the SQL result hold the same rows, order ignored."""
    got = sorted(rows_of_spark(df), key=repr)
    want = sorted(rows_of_sql(con, sql, df.columns), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not approx:
        diff = [(g, w) for g, w in zip(got, want) if g != w]
        assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
        return
    for g, w in zip(got, want):
        for x, y in zip(g, w):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= approx * max(1.0, abs(y)), (g, w)
            else:
                assert x == y, (g, w)
