"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from marketflow.sources.schemas import RAW_TABLES


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple)) and not hasattr(v, "tolist"):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else float(f"{f:.9g}")
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        return tuple(v) if isinstance(v, list) else _norm(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def canonical_rows(df: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples (numbers to 9 significant digits), sorted."""
    df = df.astype(object)
    rows = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_on(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every raw table of ``source_dir`` as a view."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert canonical_rows(got) == canonical_rows(expected[got.columns])
