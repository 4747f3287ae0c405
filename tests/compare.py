"""Row-level comparison of a Spark result with a DuckDB twin."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["shop_customers", "shop_orders", "order_items", "order_payments", "feed_locations",
          "feed_responses", "synthetic_customers", "judge_replies", "sellers"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):  # DuckDB gives dates as times
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, decimal.Decimal)):
        return float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    cols, got = spark_rows(spark_df)
    ref = con.execute(sql).fetchdf()
    assert list(ref.columns) == cols, f"columns differ: {cols} vs {list(ref.columns)}"
    want = rows_of(ref)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i} differs:\n{a}\n{b}"
