"""Compare a DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["app_log", "behavior_lines", "activity_lines", "binlog_events", "canal_batches", "ip_ranges"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _canonical(x):
    """JSON values compared as values: 12 and 12.0 are the same number."""
    if isinstance(x, dict):
        return {k: _canonical(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_canonical(v) for v in x]
    if isinstance(x, float) and x.is_integer():
        return int(x)
    return x


def _norm(v, json_cols_value=False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if json_cols_value and isinstance(v, str):
        try:
            return json.dumps(_canonical(json.loads(v)), sort_keys=True)
        except ValueError:
            return v
    return v


def normalise(rows, cols, json_cols=()):
    idx = {c: i for i, c in enumerate(cols)}
    out = []
    for r in rows:
        out.append(tuple(_norm(r[idx[c]], c in json_cols) for c in cols))
    return Counter(out)


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, json_cols=()):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = normalise(s_rows, s_cols, json_cols)
    b = normalise(d_rows, s_cols, json_cols)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}")
