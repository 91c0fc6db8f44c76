"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["trips_2023_01", "trips_2023_02", "trips_2023_03", "taxi_zones", "zone_scenarios", "segment_scenarios", "stand_trips"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    """Plain Python value: None for any missing marker, datetimes for dates."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, 0.0, ""))
        elif isinstance(v, bool):
            out.append((0, float(v), ""))
        elif isinstance(v, (int, float)):
            out.append((0, round(float(v), 4), ""))
        elif isinstance(v, datetime.datetime):
            out.append((0, v.timestamp(), ""))
        else:
            out.append((0, 0.0, str(v)))
    return tuple(out)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date"):
        return a == b
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, tol: float = 1e-9):
    """The Spark DataFrame and the SQL result hold the same rows (any order)."""
    columns = spark_df.columns
    left = spark_df.toPandas()
    right = duck(folder).execute(sql).df()
    assert list(right.columns) == columns or sorted(right.columns) == sorted(columns), (list(right.columns), columns)
    lrows = sorted(rows_of(left, columns), key=_key)
    rrows = sorted(rows_of(right, columns), key=_key)
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} vs sql {len(rrows)}"
    bad = []
    for lr, rr in zip(lrows, rrows):
        if not all(_close(a, b, tol) for a, b in zip(lr, rr)):
            bad.append((lr, rr))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
