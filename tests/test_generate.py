"""The synthetic sales generator: reproducible, in range and partition-independent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans.weekly import Targets, run_generated_week
from ledgerline.schemas import CANONICAL_REGIONS, GENERATED_SALE_SCHEMA
from ledgerline.sources.generate import generate_sales
from ledgerline.sources.tables import TableSet
from tests.helpers import multiset

AS_OF = dt.date(2024, 7, 2)


def test_values_do_not_depend_on_partitioning(spark):
    a = generate_sales(spark, 5000, seed=42, as_of=AS_OF, partitions=1)
    b = generate_sales(spark, 5000, seed=42, as_of=AS_OF, partitions=7)
    assert multiset(a.collect()) == multiset(b.collect())
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in GENERATED_SALE_SCHEMA]


def test_first_quantities_with_seed_42(spark):
    rows = generate_sales(spark, 5, seed=42, as_of=AS_OF).orderBy("sale_id").collect()
    assert [r.quantity for r in rows] == [9, 2, 9, 1, 1]


def test_values_stay_in_their_ranges(spark):
    df = generate_sales(spark, 20000, seed=7, as_of=AS_OF, first_id=1000)
    r = df.agg(
        F.min("sale_id"), F.max("sale_id"), F.min("customer_id"), F.max("customer_id"),
        F.min("product_id"), F.max("product_id"), F.min("quantity"), F.max("quantity"),
        F.min("sale_amount"), F.max("sale_amount"), F.min("sale_date"), F.max("sale_date"),
        F.count_distinct("sale_id"),
    ).first()
    assert (r[0], r[1], r[12]) == (1000, 20999, 20000)
    assert 1 <= r[2] and r[3] <= 100_000 and 1 <= r[4] and r[5] <= 1000 and r[6] == 1 and r[7] == 10
    assert 10.0 <= r[8] and r[9] <= 1000.0
    assert AS_OF - dt.timedelta(days=365) <= r[10] and r[11] <= AS_OF
    cents = df.filter(F.abs(F.round(F.col("sale_amount") * 100) - F.col("sale_amount") * 100) > 1e-6).count()
    assert cents == 0
    assert {x.region for x in df.select("region").distinct().collect()} == set(CANONICAL_REGIONS)


def test_the_generated_job_loads_only_on_its_first_run(spark, work_dir):
    targets = Targets(spark, TableSet(work_dir))
    ts = dt.datetime(2024, 7, 2, 12, 45)
    first = run_generated_week(spark, targets, 1, ts, n=3000)
    assert (first.raw_rows, first.inserted_rows, first.violations) == (3000, 3000, 0)
    again = run_generated_week(spark, targets, 2, ts + dt.timedelta(days=7), n=3000)
    assert again.inserted_rows == 0 and again.snapshot_rows == first.snapshot_rows
    assert targets.history.read().select("aggregation_date").distinct().count() == 2
