"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("messages", "state_vectors", "airports", "flight_data", "airports_next", "landing_runs", "region_snapshots")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm_value(v.item())
    except ImportError:
        pass
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same multiset of rows."""
    got = spark_frame(spark_df)
    want = duckdb_frame(sql, tables_dir)
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = normalized_rows(got, cols), normalized_rows(want, cols)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; only in Spark: {sorted(gs - ws, key=str)[:5]}; "
            f"only in reference: {sorted(ws - gs, key=str)[:5]}"
        )
    return len(g)
