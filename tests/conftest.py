"""Shared fixtures: one local Spark session and DuckDB views over the same parquet tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
SCALE = os.environ.get("TEST_SCALE", "sf0.01")
FOLDER = os.path.join(DATA_DIR, SCALE)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("adrec-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    s = builder.getOrCreate()
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adrec-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def folder():
    return FOLDER


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(FOLDER)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(FOLDER, f)}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of(df, places=6):
    """Spark rows as sorted tuples with doubles rounded."""
    cols = df.columns
    out = [tuple(_norm(r[c], places) for c in cols) for r in df.collect()]
    return sorted(out, key=repr)


def duck_rows(con, sql, columns, places=6):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    out = [tuple(_norm(v, places) for v in r) for r in res]
    return sorted(out, key=repr)


def assert_same(df, con, sql, places=6):
    got = rows_of(df, places)
    want = duck_rows(con, sql, df.columns, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
