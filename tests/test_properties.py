"""Laws the jobs must keep: idempotence, partition independence, sketch error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline.operators.aggregate import (
    aggregate_sales,
    approx_amount_quantiles,
    approx_distinct_customers_per_group,
    distinct_customers_per_group,
)
from ledgerline.operators.clean import clean_sales, dedupe_by_key
from ledgerline.queries import runs
from ledgerline.schemas import BATCH_COLUMNS
from ledgerline.sources.tables import TableSet
from tests.helpers import multiset


def _read(spark, folder, name):
    return TableSet(folder).read(spark, name)


def test_dedupe_is_idempotent_and_keeps_one_row_per_key(spark, medium_dir):
    batches = _read(spark, medium_dir, "sale_batches").select(*BATCH_COLUMNS)
    once = dedupe_by_key(batches)
    twice = dedupe_by_key(once)
    assert multiset(once.collect()) == multiset(twice.collect())
    keys = batches.select("sale_id").distinct().count()
    assert once.count() == keys


def test_cleaning_the_cleaned_output_changes_nothing(spark, small_dir):
    batches = _read(spark, small_dir, "sale_batches")
    once = clean_sales(batches)
    again = clean_sales(once.withColumn("sale_date", F.to_date("sale_date")))
    assert multiset(once.collect()) == multiset(again.collect())


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    fact = _read(spark, medium_dir, "fact_sales")
    a = aggregate_sales(fact.repartition(1)).collect()
    b = aggregate_sales(fact.repartition(13, "customer_id")).collect()
    assert multiset(a) == multiset(b)


def test_summary_totals_equal_fact_totals(spark, medium_dir):
    fact = _read(spark, medium_dir, "fact_sales")
    summary = aggregate_sales(fact)
    s = summary.agg(F.sum("total_quantity")).first()[0]
    f = fact.agg(F.sum("quantity")).first()[0]
    assert s == f


def test_approx_distinct_is_within_the_allowed_error(spark, medium_dir):
    fact = _read(spark, medium_dir, "fact_sales")
    exact = {(r.region, r.product_id): r.customers for r in distinct_customers_per_group(fact).collect()}
    approx = {(r.region, r.product_id): r for r in approx_distinct_customers_per_group(fact).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        est = approx[k].customers_estimate
        assert abs(est - n) <= max(2, 0.15 * n), (k, n, est)


def test_approx_quantiles_are_within_one_percent_of_rank(spark, medium_dir):
    fact = _read(spark, medium_dir, "fact_sales")
    got = {r.region: r for r in approx_amount_quantiles(fact).collect()}
    amounts = {}
    for r in fact.select("region", "sale_amount").filter(F.col("sale_amount").isNotNull()).collect():
        amounts.setdefault(r.region, []).append(r.sale_amount)
    for region, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[region].amount_rows == n
        for q, col in ((0.5, "median"), (0.9, "p90")):
            target = math.ceil(q * n)
            value = got[region][col]
            lo = min(i for i, v in enumerate(values, 1) if v == value)
            hi = max(i for i, v in enumerate(values, 1) if v == value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (region, col, value, target)


def test_rerun_reports_nothing_new_on_the_second_attempt(spark, small_dir):
    rows = {r.attempt: r for r in runs.rerun_is_idempotent(spark, small_dir).collect()}
    assert (rows[2].inserted_rows, rows[2].snapshot_rows, rows[2].published_rows) == (0, 0, 0)
    assert (rows[2].fact_rows, rows[2].history_rows, rows[2].warehouse_rows) == (
        rows[1].fact_rows, rows[1].history_rows, rows[1].warehouse_rows)
