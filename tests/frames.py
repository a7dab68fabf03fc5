"""Helpers to compare query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEED_TABLES = ("shopper_feed", "catalogue_internal", "catalogue_external", "cart_line_feed")


def duck(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feeds_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return str(v)


def rows_of(pdf) -> list[tuple]:
    recs = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    return sorted((tuple(_cell(v) for v in r) for r in recs), key=repr)


def same_rows(want, got, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two pandas frames as multisets; doubles within a relative tolerance."""
    if list(want.columns) != list(got.columns):
        return False, f"columns {list(want.columns)} != {list(got.columns)}"
    w, g = rows_of(want), rows_of(got)
    if len(w) != len(g):
        return False, f"row counts {len(w)} != {len(g)}"
    for a, b in zip(w, g):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or abs(float(x) - float(y)) > rel * max(1.0, abs(float(x))):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""
