"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("arrival_polls", "arrival_responses", "route_stop_lists", "agency_stop_lists", "stop_places",
          "route_labels", "route_terminals", "service_days", "day_slots")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def spark_rows(df, columns):
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns)


def assert_same_rows(spark_df, con, sql, columns=None, float_tol=1e-6):
    columns = list(columns or spark_df.columns)
    a = sorted(spark_rows(spark_df, columns), key=_key)
    b = sorted(duck_rows(con, sql, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= float_tol * max(1.0, abs(u), abs(v)), f"row {i} col {c}: {u} vs {v}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {c}: {u!r} vs {v!r}\n{x}\n{y}"
