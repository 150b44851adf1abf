"""Compare a Spark job's result with its reference SQL evaluated by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["posts", "synsets", "state_codes", "regions", "score_lines", "geocodes"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v, digits) for v in list(value))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v if not (isinstance(v, float) and math.isnan(v)) else None, digits)
                  for v in rec)] += 1
    return out


def spark_rows(sdf, digits: int) -> tuple[list[str], Counter]:
    columns = sdf.columns
    out = Counter()
    for row in sdf.collect():
        out[tuple(_norm(v, digits) for v in row)] += 1
    return columns, out


def _dates_as_days(rows: Counter, date_idx: list[int]) -> Counter:
    if not date_idx:
        return rows
    out = Counter()
    for rec, n in rows.items():
        rec = list(rec)
        for i in date_idx:
            if rec[i] is not None:
                rec[i] = str(rec[i])[:10]
        out[tuple(rec)] += n
    return out


def assert_matches(sdf, sql: str, data_dir: str, digits: int = 6) -> int:
    """Assert the Spark result equals the SQL result as a multiset; return row count."""
    columns, got = spark_rows(sdf, digits)
    expected_df = duckdb_frame(sql, data_dir)
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    expected = rows_of(expected_df, columns, digits)
    date_idx = [i for i, f in enumerate(sdf.schema.fields) if f.dataType.typeName() == "date"]
    got, expected = _dates_as_days(got, date_idx), _dates_as_days(expected, date_idx)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
            f"missing {missing}; unexpected {extra}")
    return sum(got.values())
