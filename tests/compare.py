"""Result comparison helpers for tests: multiset equality with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(tables_dir: str, sql: str, columns: list[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
    return [tuple(_norm(x) for x in r) for r in data]


def assert_same_rows(actual: list[tuple], expected: list[tuple], limit: int = 8) -> None:
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}")
