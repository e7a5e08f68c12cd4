"""Helpers that compare a Spark DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = (
    "attendance",
    "tbl_shift_schedule",
    "employees",
    "shifts",
    "employee_leaves",
    "leaves",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) for x in v):
            return _norm(dict(v))
        return json.dumps([_norm(x) for x in v])
    if hasattr(v, "asDict"):
        return json.dumps(_norm(v.asDict()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x) for x in r))
    return out


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    return cols, rows


def assert_same_rows(df, con, sql: str, ordered: bool = False, show: int = 5):
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if not ordered:
        expected = sorted(expected, key=_key)
        got = sorted(got, key=_key)
    if expected != got:
        missing = [r for r in expected if r not in set(got)][:show]
        extra = [r for r in got if r not in set(expected)][:show]
        raise AssertionError(
            f"rows differ: expected {len(expected)} got {len(got)}\n"
            f"missing (first {show}): {missing}\nextra (first {show}): {extra}"
        )
