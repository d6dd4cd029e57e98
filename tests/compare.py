"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("searches", "exemplars", "sightings", "sighting_lines", "raw_pages")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _value(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x, digits) for x in v)
    if isinstance(v, (int, np.integer)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns, digits: int = 6):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_value(v, digits) for v in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got, expected.columns, digits), rows(expected, expected.columns, digits)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"rows differ: spark {len(a)} vs reference {len(b)}; "
            f"only in spark {sorted(sa - sb, key=repr)[:3]}; only in reference {sorted(sb - sa, key=repr)[:3]}"
        )
