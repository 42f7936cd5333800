"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["corpus_lines", "chart_snapshots", "listening_history", "listen_messages",
          "song_catalog", "documents", "lineitem", "part", "events",
          "listen_topic", "ingest_commits"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _signature(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def assert_same_rows(spark_df, con, sql, ordered: bool = False):
    """Same rows, ignoring order; floats equal within a relative 1e-9 (summation order differs)."""
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if ordered:
        assert len(got) == len(want) and all(
            all(_close(a, b) for a, b in zip(g, w)) for g, w in zip(got, want))
        return
    cg, cw = Counter(got), Counter(want)
    missing, extra = list((cw - cg).elements()), list((cg - cw).elements())
    unmatched = []
    pool: dict = {}
    for r in extra:
        pool.setdefault(_signature(r), []).append(r)
    for r in missing:
        cands = pool.get(_signature(r), [])
        hit = next((c for c in cands if all(_close(a, b) for a, b in zip(r, c))), None)
        if hit is None:
            unmatched.append(r)
        else:
            cands.remove(hit)
    left = [r for rs in pool.values() for r in rs]
    assert not unmatched and not left, \
        f"missing {unmatched[:5]} extra {left[:5]} (got {len(got)} want {len(want)})"


def rounded_rows(df, places: int = 9):
    """Rows of ``df`` sorted, floats rounded, for comparisons that ignore summation order."""
    return sorted((tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=repr)
