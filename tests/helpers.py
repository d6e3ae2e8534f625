"""Comparison helpers: run the SQL statement of a query in DuckDB over the same Parquet
tables and compare multisets of rows with a Spark result."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("tariff_facts", "upload_log", "tariff_events", "applied_tariffs",
          "petitions", "network_tariffs", "review_requests")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _value(x):
    if x is None or x is pd.NaT or x is pd.NA:
        return None
    if isinstance(x, (bool, np.bool_)):
        return bool(x)
    if isinstance(x, (float, np.floating)):
        return None if math.isnan(x) else round(float(x), 6)
    if isinstance(x, (int, np.integer)):
        return round(float(x), 6)
    if isinstance(x, (datetime.date, datetime.datetime, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(x).isoformat()
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(map(_value, x))
    return str(x)


def rows_of(df: pd.DataFrame) -> Counter:
    return Counter(tuple(_value(x) for x in r) for r in df.astype(object).itertuples(index=False))


def assert_same_rows(spark_df, sql: str, root: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows,
    with the same column names in the same order. Returns the row count."""
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = rows_of(got), rows_of(want)
    if a != b:
        extra = list((a - b).elements())[:3]
        missing = list((b - a).elements())[:3]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(b.values())} expected; "
            f"unexpected {extra}; missing {missing}")
    return len(got)
