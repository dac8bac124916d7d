"""Comparison of Spark results with reference query results, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "appointment_events appointments invoices pay_requests patients patient_writes users "
    "auth_requests booking_requests portal_messages log_lines pods"
).split()


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both multisets of rows are equal, else a short description."""
    a, b = rows_of(spark_rows), rows_of(ref_rows)
    if len(a) != len(b):
        sa, sb = set(map(str, a)), set(map(str, b))
        return f"{len(a)} rows vs {len(b)}; only ours: {sorted(sa - sb)[:3]}; only reference: {sorted(sb - sa)[:3]}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"first difference: {x} vs {y}"
    return None


def spark_records(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
