"""Comparison of a Spark result with a DuckDB reference result, as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("invoice_lines", "stock_exclusions", "text_extract")


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        return con.sql(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, f"{round(float(v), 6):.6f}"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_rows: list, columns: list[str], expected: pd.DataFrame) -> list[str]:
    """Differences between Spark rows and the reference frame (empty when equal)."""
    problems = []
    exp_cols = list(expected.columns)
    if [c.lower() for c in exp_cols] != [c.lower() for c in columns]:
        problems.append(f"columns differ: {columns} vs {exp_cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    want = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if not _close(a, b):
                problems.append(f"{c}: {a!r} vs {b!r} in {g} / {w}")
                break
        if len(problems) > 5:
            break
    return problems
