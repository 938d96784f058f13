"""Shared test helpers: data folders, DuckDB views and row-set comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("session_log", "customer_history", "stage_codes")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``scale_dir`` as views."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """The Spark result and the expected frame hold the same multiset of rows."""
    cols = columns or list(spark_df.columns)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)
