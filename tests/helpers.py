"""Comparison helpers for query results."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if hasattr(v, "date") and hasattr(v, "hour"):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str, digits: int = 6):
    got = rows_of(spark_df, digits)
    want = duck_rows(con, sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
