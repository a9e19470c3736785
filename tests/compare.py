"""Compare a Spark DataFrame with rows DuckDB computes from the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import DataFrame

TABLES = ["spec_records", "score_requests", "mpg_measurements", "spec_csv_lines", "fit_configs", "orders", "lineitem"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def assert_same_rows(df: DataFrame, folder: str, sql: str, digits: int = 9) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows (floats to ``digits``)."""
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns, (df.columns, columns)
    got = normalized([tuple(r) for r in df.collect()], digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
