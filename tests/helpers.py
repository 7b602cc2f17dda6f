"""Helpers shared by the tests: DuckDB views over a data folder and result comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    """Folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def normalise_rows(rows, columns, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns):
    return [r.asDict(recursive=True) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    frame = con.execute(sql).fetch_df()
    records = []
    for rec in frame.to_dict("records"):
        records.append({c: (None if _is_missing(rec[c]) else rec[c]) for c in columns})
    return records


def _is_missing(v) -> bool:
    if v is None:
        return True
    if isinstance(v, float) and math.isnan(v):
        return False
    try:
        return bool(pd.isna(v)) if not hasattr(v, "__len__") else False
    except (TypeError, ValueError):
        return False


def diff_rows(a, b, limit: int = 5):
    sa, sb = set(a), set(b)
    return sorted(sa - sb, key=str)[:limit], sorted(sb - sa, key=str)[:limit]


def assert_same(spark_df, con, sql: str, columns=None, digits: int = 6):
    columns = columns or spark_df.columns
    got = normalise_rows(spark_rows(spark_df, columns), columns, digits)
    want = normalise_rows(duck_rows(con, sql, columns), columns, digits)
    only_spark, only_duck = diff_rows(got, want)
    assert len(got) == len(want) and not only_spark and not only_duck, (
        f"rows {len(got)} vs {len(want)}; only in Spark: {only_spark}; only in SQL: {only_duck}")
