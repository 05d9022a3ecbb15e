"""Compare a Spark job's result with a DuckDB reference query over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["parcel_cards", "sale_records", "exemptions", "land_lines", "building_permits",
          "township_codes", "land_rates"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_duckdb(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time() and v.tzinfo is None:
        return v.date()
    return v


def normalize(df: pd.DataFrame, columns: list[str], digits: int = 7) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v, digits)
                          for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def compare(spark_df, sql: str, tables_dir: str, digits: int = 7) -> tuple[bool, str]:
    """True when both give the same rows (floats to ``digits`` significant digits)."""
    got = spark_df.toPandas()
    want = run_duckdb(sql, tables_dir)
    cols = list(got.columns)
    if [c.lower() for c in cols] != [c.lower() for c in want.columns]:
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    want.columns = cols
    a, b = normalize(got, cols, digits), normalize(want, cols, digits)
    if len(a) != len(b):
        return False, f"row count {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return False, f"{len(bad)} rows differ, e.g. spark={bad[0][0]} duckdb={bad[0][1]}"
    return True, f"{len(a)} rows match"
