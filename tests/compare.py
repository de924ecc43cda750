"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb
import numpy as np


def canon(value):
    """A canonical, hashable text form of one cell."""
    if value is None:
        return None
    if isinstance(value, float) and np.isnan(value):
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, (int, float)):
        d = decimal.Decimal(str(value))
        return format(d.normalize(), "f") if d != 0 else "0"
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return json.dumps({str(k): canon(v) for k, v in sorted(value.items(), key=lambda kv: str(kv[0]))})
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=False))
    if isinstance(value, (list, tuple, np.ndarray)):
        return json.dumps([canon(v) for v in list(value)])
    return str(value)


def spark_rows(df):
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    return [tuple(canon(v) for v in row) for row in rows]


def sort_key(row):
    return tuple("\x00" if v is None else v for v in row)


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False):
    got = spark_rows(spark_df)
    want = duck_rows(data_dir, sql)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
