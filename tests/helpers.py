"""Comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import datetime as dt
        if isinstance(a, dt.datetime) and not isinstance(b, dt.datetime):
            b = dt.datetime.combine(b, dt.time())
        if isinstance(b, dt.datetime) and not isinstance(a, dt.datetime):
            a = dt.datetime.combine(a, dt.time())
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same multiset of rows (or same sequence when ``ordered``), floats approximately."""
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    exp = rows_of(expected, columns)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)), (g, e)


def write_tables(spark, root: str, tables: dict) -> str:
    """Write ``{name: (rows, ddl_schema)}`` as ``{root}/{name}.parquet``; returns ``root``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(root, f"{name}.parquet"))
    return root
