"""Physical plans: one shuffle per aggregation, pruned scans, no Python in the hot path."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ledgerline.operators.aggregate import aggregate_sales, top_customers
from ledgerline.operators.clean import batch_of, dedupe_by_key
from ledgerline.operators.load import new_rows
from ledgerline.schemas import BATCH_COLUMNS
from ledgerline.sources.tables import TableSet


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read(spark, folder, name):
    return TableSet(folder).read(spark, name)


def test_summary_is_one_exchange_with_partial_aggregation_and_a_pruned_scan(spark, small_dir):
    p = plan(aggregate_sales(_read(spark, small_dir, "fact_sales")))
    assert p.count("Exchange hashpartitioning") == 1
    assert p.count("HashAggregate") == 2
    assert "EvalPython" not in p and "ArrowEvalPython" not in p
    schema = re.search(r"ReadSchema: struct<([^>\n]*)>", p).group(1)
    assert "customer_id" not in schema and "sale_date" not in schema and "sale_id" not in schema


def test_dedupe_limits_each_key_before_the_shuffle(spark, small_dir):
    p = plan(dedupe_by_key(_read(spark, small_dir, "sale_batches").select(*BATCH_COLUMNS)))
    assert p.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in p and "Partial" in p


def test_week_filter_reaches_the_scan(spark, small_dir):
    p = plan(batch_of(_read(spark, small_dir, "sale_batches"), 7))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(batch_id,7\)", p)


def test_the_anti_join_reads_only_the_fact_key(spark, small_dir):
    batch = batch_of(_read(spark, small_dir, "sale_batches"), 7)
    p = plan(new_rows(batch, _read(spark, small_dir, "fact_sales")))
    scans = re.findall(r"ReadSchema: struct<([^>\n]*)>", p)
    assert "sale_id:bigint" in scans


def test_a_load_shuffles_no_key_column_of_the_fact_table(spark, small_dir):
    batch = batch_of(_read(spark, small_dir, "sale_batches"), 7).select("sale_id", "quantity")
    fact = _read(spark, small_dir, "fact_sales")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sifted, shuffled = new_rows(batch, fact), new_rows(batch, fact, limit=0)
        # Rows of the fact table are shuffled only after the semi-join with the delivered keys.
        below_exchange = r"Exchange hashpartitioning\(sale_id[^\n]*\n[^\n]*{}"
        assert re.search(below_exchange.format(r"(Project[^\n]*\n[^\n]*)?BroadcastHashJoin [^\n]*LeftSemi"), plan(sifted))
        assert "BroadcastHashJoin" not in plan(shuffled)
        rows = sorted(map(tuple, sifted.collect()), key=str)
        assert rows and rows == sorted(map(tuple, shuffled.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_top_k_is_a_bounded_sort(spark, small_dir):
    p = plan(top_customers(_read(spark, small_dir, "fact_sales"), 100))
    assert "TakeOrderedAndProject" in p
