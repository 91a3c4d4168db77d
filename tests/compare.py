"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("click_messages", "link_catalog", "link_totals", "consumer_offsets",
          "session_counters", "counter_increments", "new_sessions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else round(float(v), 9)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(_canon(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_canon(row[i]) for i in idx) for row in res.fetchall()]


def assert_same(df, con, sql, columns=None, show=5):
    columns = columns or df.columns
    got = Counter(spark_rows(df, columns))
    want = Counter(duck_rows(con, sql, columns))
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs reference {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in reference: {missing}")
