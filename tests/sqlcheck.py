"""Helpers that compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "mobile_accounts", "mobile_subscriptions", "app_users", "wide_kpi_history", "prefix_kpi_history", "app_access_log",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    cols = columns or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    same = len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))
    assert same, f"{len(got)} rows from Spark vs {len(want)} from SQL; first diff: " + str(
        next(((g, w) for g, w in zip(got, want) if not _close(g, w)), None)
    )
