"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "messages", "mailboxes", "addresses", "subjects",
    "local_message_actions", "accounts", "cleanup_rules", "recipients", "store_rules",
]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return int(value)
        return round(value, 6)
    if isinstance(value, datetime.date) and not isinstance(value, pd.Timestamp):
        value = pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        return value.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Equal as multisets of rows over the Spark columns, in that order."""
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    cols = list(got.columns)
    if sorted(cols) != sorted(expected.columns):
        return False, f"columns differ: {cols} vs {list(expected.columns)}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a == b:
        return True, f"{len(a)} rows"
    extra = [r for r in a if r not in set(b)][:5]
    missing = [r for r in b if r not in set(a)][:5]
    return False, f"spark {len(a)} rows vs sql {len(b)}; extra {extra}; missing {missing}"
