"""Shared fixtures: one local Spark session and the landed tables as DuckDB views.

Test data lives under the folder named by TEST_DATA_DIR (holding sf0.001,
sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pytest

from civicmood.session import build_session

TABLES = ("raw_listings", "raw_comments", "post_store", "comment_store", "cities", "lexicon")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="civicmood-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="civicmood-test-"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(scale: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def normalized_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalized_rows(con.execute(sql).fetchall())


def assert_same_rows(df, con, sql, label=""):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{label}: {len(got)} rows from Spark, {len(want)} from SQL"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"{label}: row {i} differs\nspark: {g}\nsql:   {w}"
