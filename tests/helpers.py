"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    """A value in a form that compares exactly across Spark and DuckDB results."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, decimal.Decimal):
        return repr(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return repr(v)


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff_report(got: Counter, expected: Counter, limit: int = 3) -> str:
    extra = list((got - expected).elements())[:limit]
    missing = list((expected - got).elements())[:limit]
    return f"extra={extra} missing={missing}"
