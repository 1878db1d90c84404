"""Comparison helpers: Spark rows against DuckDB rows, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    """A comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return float(a) == float(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], tol: float = 0.0) -> None:
    """Equal column names and equal rows as multisets (floats within ``tol``)."""
    columns, rows = expected
    assert spark_df.columns == columns
    got = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for x, y in zip(got, want):
        assert all(_close(u, v, tol) for u, v in zip(x, y)), f"{x} != {y}"
