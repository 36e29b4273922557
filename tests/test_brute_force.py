"""Dedupe, the summary and the quarantine load against brute-force Python versions.

Batches are generated with nulls, ties, Unicode region variants and repeated
keys, all made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.aggregate import aggregate_sales
from ledgerline.operators.clean import batch_winners, dedupe_by_key
from ledgerline.schemas import BATCH_SCHEMA

REGIONS = ["North", "north", "South", " South", "South ", "East​", "Ｗｅｓｔ", "Northern Territories",
           "Northern Territories!", None]
TS = dt.datetime(2026, 9, 1, 12, 45)

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),
        st.one_of(st.none(), st.integers(1, 3)),
        st.integers(1, 3),
        st.one_of(st.none(), st.integers(-2, 3)),
        st.one_of(st.none(), st.dates(dt.date(2025, 1, 1), dt.date(2025, 1, 4))),
        st.one_of(st.none(), st.sampled_from([10.0, 10.01, 0.07, 999.99, -5.5])),
        st.sampled_from(REGIONS),
        st.integers(7, 9),
    ),
    max_size=25,
)


def _key(v):
    """Sort key with nulls last; strings compare by code points."""
    return (v is None, v if v is not None else 0)


def _winner_key(r, batch_first):
    values = [r[4], r[1], r[2], r[3], r[5], r[6]]
    return ([r[7]] if batch_first else []) + [_key(v) for v in values]


def brute_dedupe(data, batch_first, by_batch=False):
    groups = defaultdict(list)
    for r in data:
        groups[(r[7], r[0]) if by_batch else r[0]].append(r)
    return Counter(min(g, key=lambda r: _winner_key(r, batch_first)) for g in groups.values())


def brute_summary(data):
    groups = defaultdict(list)
    for r in data:
        groups[(r[6], r[2])].append(r)
    out = Counter()
    for (region, product), g in groups.items():
        q = [r[3] for r in g if r[3] is not None]
        a = [Decimal(str(r[5])) for r in g if r[5] is not None]
        total = float(sum(a)) if a else None
        out[(region, product, sum(q) if q else None, total, total / len(a) if a else None)] += 1
    return out


def frame(spark, data):
    return spark.createDataFrame([r + (TS,) for r in data], BATCH_SCHEMA)


SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(data=rows)
def test_dedupe_by_key_keeps_the_first_batch_winner(spark, data):
    got = Counter(tuple(r)[:8] for r in dedupe_by_key(frame(spark, data)).collect())
    assert got == brute_dedupe(data, batch_first=True)


@SETTINGS
@given(data=rows)
def test_batch_winners_pick_per_batch_and_key(spark, data):
    got = Counter(tuple(r)[:8] for r in batch_winners(frame(spark, data)).collect())
    assert got == brute_dedupe(data, batch_first=False, by_batch=True)


@SETTINGS
@given(data=rows)
def test_summary_matches_exact_decimal_arithmetic(spark, data):
    got = Counter(tuple(r) for r in aggregate_sales(frame(spark, data)).collect())
    assert got == brute_summary(data)


def brute_weeks(data, stored):
    """Week by week: quarantine, keep winners, insert valid unseen keys."""
    stored = set(stored)
    out = Counter()
    for week in sorted({r[7] for r in data}):
        rows = [r for r in data if r[7] == week]
        for r in rows:
            if r[0] is None:
                out[r[:8] + ("null_key",)] += 1
        winners = brute_dedupe([r for r in rows if r[0] is not None], batch_first=False, by_batch=True)
        for w in winners:
            if w[6] is not None and len(w[6]) > 20:
                status = "region_too_long"
            elif w[0] in stored:
                status = "stored"
            else:
                status = "new"
                stored.add(w[0])
            out[w[:8] + (status,)] += 1
    return out


@SETTINGS
@given(data=rows, stored=st.sets(st.integers(1, 6), max_size=3))
def test_one_pass_classification_equals_week_by_week(spark, data, stored):
    from ledgerline.operators.load import classify_weeks
    from ledgerline.schemas import SALE_SCHEMA

    fact = spark.createDataFrame([(k, 1, 1, 1, None, 1.0, "North") for k in stored], SALE_SCHEMA)
    got = Counter(tuple(r)[:8] + (r["status"],) for r in classify_weeks(frame(spark, data), fact).collect())
    assert got == brute_weeks(data, stored)
