"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("basket_lines", "landing_lines", "products", "acquisition_costs")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    import decimal
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if isinstance(v, (pd.Timestamp,)) or (hasattr(v, "isoformat") and not isinstance(v, str)):
        return pd.Timestamp(v).isoformat()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, 0.0, ""))
        elif isinstance(v, bool):
            key.append((1, float(v), ""))
        elif isinstance(v, int):
            key.append((1, float(v), ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.6g}"), ""))
        else:
            key.append((2, 0.0, str(v)))
    return tuple(key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare_frames(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    """Order-insensitive comparison; returns a list of problems (empty when equal)."""
    problems = []
    scols = list(spark_pdf.columns)
    ocols = list(oracle_pdf.columns)
    if scols != ocols:
        return [f"columns differ: {scols} vs {ocols}"]
    if len(spark_pdf) != len(oracle_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(oracle_pdf)}")
        return problems
    left = sorted(_rows(spark_pdf, scols), key=_sort_key)
    right = sorted(_rows(oracle_pdf, ocols), key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems
