"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import decimal

import pandas as pd

TABLES = [
    "exam_raw", "exam_feed", "export_feed", "patient_roster", "roster_changes", "roster_ops", "quality_rules",
]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (native Python values) of a DuckDB query over the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if v is pd.NaT:
        return ("null",)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return ("str", str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(spark_df, expected: tuple[list[str], list[tuple]]) -> tuple[bool, str]:
    """Whether a Spark result equals DuckDB's as a multiset of rows (floats to 1e-9)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols = expected[0]
    d_rows = [tuple(_norm(v) for v in r) for r in expected[1]]
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    key = lambda r: repr(r)
    s_sorted, d_sorted = sorted(s_rows, key=key), sorted(d_rows, key=key)
    if s_sorted == d_sorted:
        return True, ""
    from collections import Counter

    cs, cd = Counter(s_rows), Counter(d_rows)
    only_s = list((cs - cd).elements())[:3]
    only_d = list((cd - cs).elements())[:3]
    return False, f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only duckdb: {only_d}"
