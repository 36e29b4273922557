"""Runs that repeat or stop partway lose and repeat nothing; checks find what they look for."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.aggregate import aggregate_sales, partials, summary_totals_check
from ledgerline.operators.deliveries import batch_profile
from ledgerline.plans import weekly
from ledgerline.schemas import BATCH_COLUMNS, BATCH_SCHEMA, SALE_SCHEMA
from ledgerline.sources.tables import TableSet, copy_tables
from ledgerline.streaming.deliveries import StreamingDedupe, StreamingLoad
from tests.helpers import multiset

SLOT = dt.datetime(2026, 9, 1, 12, 45)
DAY = dt.date(2026, 8, 1)


def _sales(spark, rows):
    """Delivered sales of week 7 from (sale_id, quantity, amount, region)."""
    full = [dict(zip(BATCH_COLUMNS, [None] * len(BATCH_COLUMNS)),
                 sale_id=i, customer_id=1, product_id=5, quantity=q, sale_date=DAY, sale_amount=a, region=r,
                 batch_id=7, scheduled_at=SLOT) for i, q, a, r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in BATCH_SCHEMA.fields) for r in full], BATCH_SCHEMA)


def test_batch_profile_of_written_out_rows(spark):
    sales = _sales(spark, [(1, 2, 10.0, "North"), (1, 2, 10.0, "North"), (1, 3, 10.0, "North"),
                           (None, None, None, None), (None, None, None, None), (2, 1, 5.0, None)])
    profile = batch_profile(sales)
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert profile.collect() == [(7, 6, 4, 2, 2, 2, 0, 2, 3, DAY, DAY)]


def test_totals_check_finds_an_altered_group(spark):
    fact = _sales(spark, [(1, 2, 10.25, "North"), (2, 1, 5.5, "South"), (3, None, None, None)])
    assert summary_totals_check(fact).collect() == [(3, 3, 15.75, 3, 3, 15.75, True)]
    summary = aggregate_sales(fact)
    more = F.when(F.col("region") == "South", F.col("total_amount") + 1).otherwise(F.col("total_amount"))
    assert not summary_totals_check(fact, summary.withColumn("total_amount", more)).first()["matches"]


def test_a_repeated_week_quarantines_once_and_failures_are_logged(spark, work_dir, monkeypatch):
    targets = weekly.Targets(spark, TableSet(work_dir))
    sales = _sales(spark, [(1, 2, 10.0, "North"), (None, 1, 5.0, "South"), (None, 1, 5.0, "South"), (3, 1, 5.0, "x" * 21)])

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(weekly, "append_snapshot_incremental", stopped)
        with pytest.raises(RuntimeError):
            weekly.run_week_quarantine(sales, targets, 7)
    failed = targets.run_log.read().filter(F.col("state") == "failed").select("stage", "message").collect()
    assert failed == [("aggregate", "stopped for the test")]
    weekly.run_week_quarantine(sales, targets, 7)
    assert [t.count() for t in (targets.fact, targets.quarantine, targets.history, targets.warehouse)] == [1, 3, 1, 1]


def test_streams_judge_a_week_in_several_files_as_a_whole(spark, small_dir, work_dir):
    deliveries = os.path.join(work_dir, "deliveries")
    week = TableSet(small_dir).read(spark, "sale_batches").select(*BATCH_COLUMNS).filter("batch_id = 7")
    week.repartition(4).write.parquet(deliveries)
    results = []
    for name, source in (("split", deliveries), ("whole", os.path.join(work_dir, "one_file"))):
        if name == "whole":
            week.coalesce(1).write.parquet(source)
        ws = TableSet(os.path.join(work_dir, name))
        copy_tables(spark, TableSet(small_dir), ws, ["fact_sales"])
        load = StreamingLoad(spark, ws, ws.table(spark, "fact_sales", SALE_SCHEMA))
        load.run(source, ws.path("_checkpoint"))
        dedupe = StreamingDedupe(spark, ws)
        dedupe.run(source, ws.path("_checkpoint_dedupe"))
        results.append((multiset(load.inserts.read().collect()), multiset(dedupe.result().collect())))
    assert results[0] == results[1]
