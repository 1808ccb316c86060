"""Comparison helpers shared by the tests."""

import math

import duckdb
import pandas as pd


def duckdb_frame(sql: str, source_dir: str) -> pd.DataFrame:
    import os
    con = duckdb.connect()
    for name in ["survey_raw", "survey_export", "catalogue_raw"]:
        path = f"{source_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[4] == "-" and " " not in str(v)[:10] else str(v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except Exception:
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import numpy as np
        if isinstance(v, np.integer):
            return int(v)
        if isinstance(v, np.floating):
            return None if np.isnan(v) else round(float(v), 9)
        if isinstance(v, np.bool_):
            return bool(v)
    except Exception:
        pass
    if isinstance(v, pd.Timestamp):
        return str(v.date()) if v == v.normalize() else str(v)
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual, expected, context=""):
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{context}: row {a} != {e}"
