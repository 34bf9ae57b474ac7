"""Shared fixtures: one local Spark session and the sample archive folders.

The folder holding the sample archives (sf0.001, sf0.01, sf0.1) comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest

from skein.session import build_session

TABLES = ["posts", "fetch_log", "chunk_queue", "legacy_posts", "language_aliases", "watch_terms",
          "recorded_responses", "newest_ids"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="skein-tests", partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skein-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.isdir(path):
            path += "/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 8)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, name: str = "") -> None:
    got = norm_rows(tuple(r) for r in spark_df.collect())
    want = norm_rows(con.execute(sql).fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
