"""Streaming jobs: equal to the batch result, and restarts add nothing twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.schemas import BATCH_COLUMNS, BATCH_SCHEMA, SALE_SCHEMA, SUMMARY_SCHEMA
from ledgerline.sources.tables import TableSet, copy_tables
from ledgerline.streaming.deliveries import StreamingDedupe, StreamingLoad, StreamingPublish
from tests.helpers import multiset


def test_restarting_the_load_from_its_checkpoint_inserts_nothing_twice(spark, small_dir, work_dir):
    ws = TableSet(work_dir)
    copy_tables(spark, TableSet(small_dir), ws, ["fact_sales"])
    fact = ws.table(spark, "fact_sales", SALE_SCHEMA)
    before = fact.count()
    job = StreamingLoad(spark, ws, fact, summary=True)
    source = TableSet(small_dir).path("sale_batches")
    job.run(source, ws.path("_checkpoint"))
    after = fact.count()
    inserted = job.inserts.read().count()
    assert after - before == inserted > 0
    summary = multiset(job.current_summary().collect())

    # A restart from the same checkpoint finds nothing new.
    StreamingLoad(spark, ws, fact, summary=True).run(source, ws.path("_checkpoint"))
    assert fact.count() == after
    # A micro-batch replayed after a crash reuses its committed output.
    replay = StreamingLoad(spark, ws, fact, summary=True)
    epoch = replay.inserts.epochs()[-1]
    replay.handle(spark.read.schema(BATCH_SCHEMA).parquet(source), epoch)
    assert fact.count() == after
    assert multiset(replay.current_summary().collect()) == summary


def test_the_load_stream_handles_weeks_arriving_in_separate_micro_batches(spark, small_dir, work_dir):
    ws = TableSet(work_dir)
    deliveries = os.path.join(work_dir, "deliveries")
    batches = TableSet(small_dir).read(spark, "sale_batches").select(*BATCH_COLUMNS)
    for week in sorted(r.batch_id for r in batches.select("batch_id").distinct().collect()):
        batches.filter(F.col("batch_id") == week).coalesce(1).write.mode("append").parquet(deliveries)

    copy_tables(spark, TableSet(small_dir), ws, ["fact_sales"])
    split = StreamingLoad(spark, ws, ws.table(spark, "fact_sales", SALE_SCHEMA))
    split.run(deliveries, ws.path("_checkpoint_split"), files_per_trigger=1)
    assert len(split.inserts.epochs()) > 1

    whole_ws = TableSet(os.path.join(work_dir, "whole"))
    copy_tables(spark, TableSet(small_dir), whole_ws, ["fact_sales"])
    whole = StreamingLoad(spark, whole_ws, whole_ws.table(spark, "fact_sales", SALE_SCHEMA))
    whole.run(TableSet(small_dir).path("sale_batches"), whole_ws.path("_checkpoint"))
    assert multiset(split.inserts.read().collect()) == multiset(whole.inserts.read().collect())


def test_dedupe_stream_forwards_each_key_once(spark, small_dir, work_dir):
    ws = TableSet(work_dir)
    job = StreamingDedupe(spark, ws)
    job.run(TableSet(small_dir).path("sale_batches"), ws.path("_checkpoint"))
    out = job.result()
    assert out.count() == out.select("sale_id").distinct().count()
    assert out.filter(F.col("sale_id").isNull()).count() == 0


def test_publish_stream_restart_appends_nothing_twice(spark, small_dir, work_dir):
    ws = TableSet(work_dir)
    copy_tables(spark, TableSet(small_dir), ws, ["warehouse_summary"])
    warehouse = ws.table(spark, "warehouse_summary", SUMMARY_SCHEMA)
    source = TableSet(small_dir).path("summary_history")
    StreamingPublish(spark, ws, warehouse).run(source, ws.path("_checkpoint"))
    n = warehouse.count()
    StreamingPublish(spark, ws, warehouse).run(source, ws.path("_checkpoint"))
    assert warehouse.count() == n


def test_the_load_stream_resumes_when_later_weeks_arrive(spark, small_dir, work_dir):
    ws = TableSet(work_dir)
    deliveries = os.path.join(work_dir, "arriving")
    batches = TableSet(small_dir).read(spark, "sale_batches").select(*BATCH_COLUMNS)
    weeks = sorted(r.batch_id for r in batches.select("batch_id").distinct().collect())
    copy_tables(spark, TableSet(small_dir), ws, ["fact_sales"])
    fact = ws.table(spark, "fact_sales", SALE_SCHEMA)
    checkpoint = ws.path("_checkpoint")

    def deliver(some):
        for week in some:
            batches.filter(F.col("batch_id") == week).coalesce(1).write.mode("append").parquet(deliveries)

    deliver(weeks[:3])
    StreamingLoad(spark, ws, fact, summary=True).run(deliveries, checkpoint)
    deliver(weeks[3:])
    job = StreamingLoad(spark, ws, fact, summary=True)
    job.run(deliveries, checkpoint)

    whole_ws = TableSet(os.path.join(work_dir, "whole"))
    copy_tables(spark, TableSet(small_dir), whole_ws, ["fact_sales"])
    whole = StreamingLoad(spark, whole_ws, whole_ws.table(spark, "fact_sales", SALE_SCHEMA), summary=True)
    whole.run(TableSet(small_dir).path("sale_batches"), whole_ws.path("_checkpoint"))
    assert multiset(job.inserts.read().collect()) == multiset(whole.inserts.read().collect())
    assert multiset(job.current_summary().collect()) == multiset(whole.current_summary().collect())


def test_a_week_in_two_arrivals_is_judged_as_one(spark, small_dir, work_dir):
    two, last = (TableSet(small_dir).read(spark, "sale_batches").select(*BATCH_COLUMNS).filter(f"batch_id = {week}") for week in (7, 8))
    results = []
    for name in ("parts", "whole"):
        ws, deliveries = TableSet(os.path.join(work_dir, name)), os.path.join(work_dir, f"{name}_deliveries")
        copy_tables(spark, TableSet(small_dir), ws, ["fact_sales"])
        load = StreamingLoad(spark, ws, ws.table(spark, "fact_sales", SALE_SCHEMA), summary=True)
        dedupe = StreamingDedupe(spark, ws)
        arrivals = [two.unionAll(last)]
        if name == "parts":
            arrivals = [two.filter("sale_amount < 300"), two.filter("not coalesce(sale_amount < 300, false)").unionAll(last.limit(50)),
                        last.exceptAll(last.limit(50))]
        for n, rows in enumerate(arrivals, 1):
            rows.coalesce(1).write.mode("append").parquet(deliveries)
            load.run(deliveries, ws.path("_checkpoint"), week_open=n < len(arrivals))
            dedupe.run(deliveries, ws.path("_checkpoint_dedupe"), week_open=n < len(arrivals))
        results.append([multiset(df.collect()) for df in (load.inserts.read(), load.quarantine.read(), load.current_summary(), dedupe.result())])
    assert results[0] == results[1] and all(results[0])
