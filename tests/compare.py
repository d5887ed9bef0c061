"""Comparing a Spark result with rows computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("offer_index", "offer_docs", "rate_cards", "intake_sheet", "location_map")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, columns, ignore=(), rel=1e-9):
    """Compare two row lists as multisets, floats within ``rel``."""
    keep = [i for i, c in enumerate(columns) if c not in ignore]
    g = sorted((tuple(r[i] for i in keep) for r in got), key=_sort_key)
    w = sorted((tuple(r[i] for i in keep) for r in want), key=_sort_key)
    assert len(g) == len(w), f"row count {len(g)} != expected {len(w)}"
    for a, b in zip(g, w):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row mismatch:\n got  {a}\n want {b}")
