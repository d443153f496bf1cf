"""Helpers of the tests: table folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

RAW_TABLES = ("play_by_play", "game", "common_player_info", "mvp_votes")


def tables_dir(scale: str) -> str:
    """Folder of one table set under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale: str):
    """A DuckDB connection with the raw tables of ``scale`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(tables_dir(scale), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    """Rows as sorted tuples, floats rounded, timestamps naive UTC."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, scale: str):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    got = normalise(spark_df.collect())
    con = duck(scale)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = normalise(res.fetchall())
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: spark={a} duckdb={b}"
