"""Edge cases of cleaning, loading, summarising and publishing, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.aggregate import aggregate_sales
from ledgerline.operators.clean import clean_sales, conform_sales, dedupe_by_key
from ledgerline.operators.load import insert_if_absent, quarantine_load
from ledgerline.operators.warehouse import publish
from ledgerline.schemas import BATCH_SCHEMA, CLEAN_BATCH_SCHEMA, QUARANTINE_SCHEMA, SALE_SCHEMA, SUMMARY_SCHEMA
from ledgerline.sources.batches import read_sale_batches
from ledgerline.sources.tables import ParquetTable, TableSet

D = dt.date
TS = dt.datetime(2024, 7, 2, 12, 45)


def sale(i, region="North", qty=1, amount=10.0, day=D(2024, 1, 1), cust=1, prod=1):
    return (i, cust, prod, qty, day, amount, region)


def batch_rows(rows, week=1):
    return [r + (week, TS) for r in rows]


def tables(spark, work_dir):
    t = TableSet(work_dir)
    fact = t.table(spark, "fact_sales", SALE_SCHEMA)
    fact.ensure()
    return t, fact


def test_loading_the_same_batch_twice_inserts_nothing_the_second_time(spark, work_dir):
    t, fact = tables(spark, work_dir)
    batch = spark.createDataFrame([sale(1), sale(2)], SALE_SCHEMA)
    assert insert_if_absent(batch, fact, t.table(spark, "s1")).inserted_rows == 2
    assert insert_if_absent(batch, fact, t.table(spark, "s2")).inserted_rows == 0
    assert fact.count() == 2


def test_a_new_key_twice_breaks_the_load_and_leaves_the_target(spark, work_dir):
    t, fact = tables(spark, work_dir)
    batch = spark.createDataFrame([sale(7, qty=1), sale(7, qty=2)], SALE_SCHEMA)
    result = insert_if_absent(batch, fact, t.table(spark, "s"))
    assert result.repeated_key == 1 and result.inserted_rows == 0
    assert fact.count() == 0


def test_a_stored_key_twice_is_skipped_without_error(spark, work_dir):
    t, fact = tables(spark, work_dir)
    insert_if_absent(spark.createDataFrame([sale(7)], SALE_SCHEMA), fact, t.table(spark, "s1"))
    again = spark.createDataFrame([sale(7, qty=5), sale(7, qty=6)], SALE_SCHEMA)
    result = insert_if_absent(again, fact, t.table(spark, "s2"))
    assert result.violations == 0 and result.inserted_rows == 0
    assert fact.read().first().quantity == 1


def test_a_null_key_survives_dedupe_once_and_breaks_the_load(spark, work_dir):
    rows = batch_rows([sale(None, qty=1), sale(None, qty=2), sale(1)])
    deduped = dedupe_by_key(spark.createDataFrame(rows, BATCH_SCHEMA))
    assert deduped.filter(F.col("sale_id").isNull()).count() == 1
    t, fact = tables(spark, work_dir)
    cleaned = conform_sales(clean_sales(spark.createDataFrame(rows, BATCH_SCHEMA)))
    result = insert_if_absent(cleaned, fact, t.table(spark, "s"))
    assert result.null_key == 1 and result.inserted_rows == 0


def test_region_length_is_counted_in_code_points(spark, work_dir):
    t, fact = tables(spark, work_dir)
    twenty = "Northern Territories"
    assert len(twenty) == 20
    ok = insert_if_absent(spark.createDataFrame([sale(1, twenty)], SALE_SCHEMA), fact, t.table(spark, "s1"))
    assert ok.inserted_rows == 1
    # Full-width letters are one code point each but three UTF-8 bytes.
    wide = "Ｗｅｓｔ" * 5
    assert insert_if_absent(spark.createDataFrame([sale(2, wide)], SALE_SCHEMA), fact,
                            t.table(spark, "s2")).inserted_rows == 1
    # 21 characters break the rule even for a key that is already stored.
    bad = spark.createDataFrame([sale(1, "x" * 21)], SALE_SCHEMA)
    result = insert_if_absent(bad, fact, t.table(spark, "s3"))
    assert result.region_too_long == 1 and result.inserted_rows == 0


def test_conforming_an_impossible_date_fails(spark):
    # Made-up cleaned row with a date that does not exist.
    clean = spark.createDataFrame([(1, 1, 1, 1, "2024-02-30", 10.0, "North", 1)], CLEAN_BATCH_SCHEMA)
    with pytest.raises(Exception):
        conform_sales(clean).collect()


def test_conforming_keeps_null_dates_and_values(spark):
    clean = spark.createDataFrame([(1, 1, 1, -3, None, -5.0, "North", 1)], CLEAN_BATCH_SCHEMA)
    row = conform_sales(clean).first()
    assert row.sale_date is None and row.quantity == -3 and row.sale_amount == -5.0


def test_null_amounts_are_skipped_and_null_groups_kept(spark):
    rows = [sale(1, amount=10.0), sale(2, amount=None), sale(3, amount=20.0),
            sale(4, region=None, amount=5.0), sale(5, prod=9, amount=None)]
    out = {(r.region, r.product_id): r for r in aggregate_sales(spark.createDataFrame(rows, SALE_SCHEMA)).collect()}
    assert (out[("North", 1)].total_amount, out[("North", 1)].average_sale_amount) == (30.0, 15.0)
    assert out[(None, 1)].total_amount == 5.0
    assert out[("North", 9)].total_amount is None and out[("North", 9)].average_sale_amount is None


def test_publish_new_only_finishes_a_partial_copy(spark, work_dir):
    t = TableSet(work_dir)
    history = t.table(spark, "summary_history", SUMMARY_SCHEMA)
    rows = [("North", p, 1, 1.0, 1.0, dt.datetime(2024, 7, 2, 12, 45, 0, 500000)) for p in range(10)]
    history.append(spark.createDataFrame(rows, SUMMARY_SCHEMA))
    warehouse = t.table(spark, "warehouse_summary", SUMMARY_SCHEMA)
    # A copy that stopped after four rows (stamps already cut to the second).
    warehouse.append(spark.createDataFrame([r[:5] + (TS,) for r in rows[:4]], SUMMARY_SCHEMA))
    result = publish(history, warehouse, t.table(spark, "s"), mode="new_only")
    assert result.received_rows == 6 and warehouse.count() == 10
    assert publish(history, warehouse, t.table(spark, "s2"), mode="new_only").received_rows == 0


def test_publish_preview_limit(spark, work_dir):
    t = TableSet(work_dir)
    history = t.table(spark, "summary_history", SUMMARY_SCHEMA)
    history.append(spark.createDataFrame([("East", p, 1, 1.0, 1.0, TS) for p in range(101)], SUMMARY_SCHEMA))
    warehouse = t.table(spark, "warehouse_summary", SUMMARY_SCHEMA)
    assert publish(history, warehouse, t.table(spark, "s"), mode="full", limit=100).received_rows == 100


def test_overwriting_the_input_is_refused_and_the_files_stay(spark, work_dir):
    t = TableSet(work_dir)
    table = t.table(spark, "sales_clean", SALE_SCHEMA)
    table.append(spark.createDataFrame([sale(1), sale(2)], SALE_SCHEMA))
    with pytest.raises(ValueError):
        table.overwrite(table.read().filter("sale_id = 1"))
    assert table.count() == 2


def test_quarantine_load_rejects_null_keys_and_long_regions(spark, work_dir):
    t, fact = tables(spark, work_dir)
    fact.append(spark.createDataFrame([sale(1)], SALE_SCHEMA))
    quarantine = t.table(spark, "quarantine", QUARANTINE_SCHEMA)
    rows = batch_rows([sale(None), sale(None), sale(1, qty=9), sale(2, "y" * 21), sale(3), sale(3, qty=0)])
    result = quarantine_load(spark.createDataFrame(rows, BATCH_SCHEMA), fact, quarantine, t.table(spark, "s"))
    assert (result.raw_rows, result.quarantined_rows, result.stored_keys, result.inserted_rows) == (6, 3, 1, 1)
    reasons = sorted(r.reason for r in quarantine.read().collect())
    assert reasons == ["null_key", "null_key", "region_too_long"]
    # Key 3's winner is the smaller quantity; key 1 keeps its stored row.
    assert {(r.sale_id, r.quantity) for r in fact.read().collect()} == {(1, 1), (3, 0)}


def test_strict_batch_read_rejects_a_missing_column(spark, work_dir):
    good = spark.createDataFrame(batch_rows([sale(1)]), BATCH_SCHEMA)
    folder = os.path.join(work_dir, "deliveries")
    good.write.parquet(folder)
    assert read_sale_batches(spark, folder).count() == 1
    good.drop("region").write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="missing column region"):
        read_sale_batches(spark, folder)


def test_strict_batch_read_rejects_a_retyped_column(spark, work_dir):
    folder = os.path.join(work_dir, "retyped")
    bad = spark.createDataFrame(batch_rows([sale(1)]), BATCH_SCHEMA).withColumn("quantity", F.col("quantity").cast("long"))
    bad.write.parquet(folder)
    with pytest.raises(ValueError, match="quantity"):
        read_sale_batches(spark, folder)


def test_ensure_creates_missing_tables_and_keeps_existing(spark, work_dir):
    t = TableSet(work_dir)
    fact = t.table(spark, "fact_sales", SALE_SCHEMA)
    assert fact.ensure() is False
    fact.append(spark.createDataFrame([sale(1)], SALE_SCHEMA))
    assert fact.ensure() is True and fact.count() == 1
    assert ParquetTable(spark, fact.path, SALE_SCHEMA).read().schema == SALE_SCHEMA


def test_a_layered_table_reads_its_base_and_never_writes_it(spark, work_dir):
    from ledgerline.sources.tables import LayeredTable

    base = TableSet(os.path.join(work_dir, "base")).table(spark, "fact_sales", SALE_SCHEMA)
    base.append(spark.createDataFrame([sale(1), sale(2)], SALE_SCHEMA))
    files = base.data_files()
    layered = LayeredTable(spark, base.path, os.path.join(work_dir, "layer"), SALE_SCHEMA)
    assert layered.exists() and layered.count() == 2
    assert layered.append(spark.createDataFrame([sale(3)], SALE_SCHEMA)) == 1
    assert layered.count() == 3 and base.count() == 2 and base.data_files() == files
    with pytest.raises(ValueError):
        layered.overwrite(layered.read())


def test_cluster_by_region_writes_non_overlapping_sorted_files(spark, small_dir, work_dir):
    from ledgerline.operators.warehouse import cluster_by_region

    out = os.path.join(work_dir, "clustered")
    cluster_by_region(TableSet(small_dir).read(spark, "warehouse_summary"), 4).write.parquet(out)
    df = spark.read.parquet(out).withColumn("file", F.col("_metadata.file_path"))
    ranges = sorted(
        (r["lo"], r["hi"]) for r in df.groupBy("file").agg(
            F.min(F.struct("region", "product_id")).alias("lo"), F.max(F.struct("region", "product_id")).alias("hi")
        ).collect()
    )
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert tuple(hi) < tuple(lo)
    for f in [r.file for r in df.select("file").distinct().collect()]:
        keys = [(r.region, r.product_id) for r in spark.read.parquet(f).collect()]
        assert keys == sorted(keys)


def test_stamps_do_not_move_with_the_session_time_zone(spark):
    from ledgerline.functions.columns import ntz_literal, truncate_to_second

    # 02:30 on this day does not exist in Los Angeles (clocks jump to 03:00).
    ts = dt.datetime(2026, 3, 8, 2, 30, 0, 999999)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(ntz_literal(ts).alias("a"), truncate_to_second(ntz_literal(ts)).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.a == ts and row.b == ts.replace(microsecond=0)


def test_publishing_sends_late_rows_and_what_a_limit_left_out(spark, work_dir):
    t = TableSet(work_dir)
    history = t.table(spark, "summary_history", SUMMARY_SCHEMA)
    warehouse = t.table(spark, "warehouse_summary", SUMMARY_SCHEMA)

    def add(products):
        history.append(spark.createDataFrame([("North", p, 1, 1.0, 1.0, TS) for p in products], SUMMARY_SCHEMA))

    add(range(5))
    assert publish(history, warehouse, t.table(spark, "s1"), limit=2).received_rows == 2
    assert publish(history, warehouse, t.table(spark, "s2")).received_rows == 3
    add(range(5, 8))  # they arrive late, under a stamp already published
    assert publish(history, warehouse, t.table(spark, "s3")).received_rows == 3
    assert publish(history, warehouse, t.table(spark, "s4")).received_rows == 0


def test_object_store_uris_are_given_to_arrow_in_its_own_scheme():
    from ledgerline.sources.batches import arrow_uri

    assert arrow_uri("s3a://bucket/deliveries/part-0.parquet") == "s3://bucket/deliveries/part-0.parquet"
    assert arrow_uri("file:/data/part-0.parquet") == "file:/data/part-0.parquet"
    assert arrow_uri("hdfs://nn:8020/data/x.parquet") == "hdfs://nn:8020/data/x.parquet"


def test_the_footer_check_needs_nothing_from_this_package_on_executors(spark, work_dir):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from ledgerline.sources.batches import _footer_mismatches

    folder = os.path.join(work_dir, "one")
    spark.createDataFrame(batch_rows([sale(1)]), BATCH_SCHEMA).drop("region").coalesce(1).write.parquet(folder)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    blob = os.path.join(work_dir, "check.pkl")
    with open(blob, "wb") as f:
        cloudpickle.dump(_footer_mismatches([("sale_id", "int64"), ("region", "string")]), f)
    # A fresh interpreter without this repository on its path, as an executor may be.
    code = (
        "import pickle, sys, pandas as pd; fn = pickle.load(open(sys.argv[1], 'rb')); "
        "out = list(fn(iter([pd.DataFrame({'file': ['file:' + sys.argv[2]]})]))); "
        "print(out[0]['problem'].tolist())"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code, blob, os.path.join(folder, part)],
                          cwd=work_dir, env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
    assert "missing column region" in done.stdout
