"""A two-week run on hand-built batches, with the expected history and warehouse.

The rows are made up for the test. Week 1 holds an exact duplicate, a
conflicting duplicate decided by the tie-break, a leap day and the extreme
ids and amounts; week 2 resends a stored key with other values and adds one
new key in an existing group and one in a new group.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.warehouse import publish
from ledgerline.plans.weekly import Targets, run_week
from ledgerline.schemas import BATCH_SCHEMA, SALE_SCHEMA
from ledgerline.sources.tables import TableSet

D = dt.date
RUN1 = dt.datetime(2024, 7, 2, 12, 45, 0, 123456)
RUN2 = dt.datetime(2024, 7, 9, 12, 45, 0, 999999)

WEEK1 = [
    (1, 10, 1, 2, D(2024, 1, 5), 100.00, "North"),
    (1, 10, 1, 2, D(2024, 1, 5), 100.00, "North"),
    (2, 11, 1, 3, D(2024, 2, 29), 50.50, "North"),
    (2, 12, 2, 9, D(2024, 3, 1), 999.99, "South"),
    (3, 13, 2, 10, D(2023, 12, 31), 1000.00, "South"),
    (4, 100000, 1000, 1, D(2024, 6, 30), 10.00, "West"),
]
WEEK2 = [
    (3, 13, 2, 1, D(2023, 7, 1), 20.00, "South"),
    (5, 14, 1, 4, D(2024, 7, 2), 29.50, "North"),
    (6, 15, 3, 6, D(2024, 7, 2), 60.00, "East"),
]


@pytest.fixture
def batches(spark):
    rows = [r + (1, RUN1.replace(microsecond=0)) for r in WEEK1] + [r + (2, RUN2.replace(microsecond=0)) for r in WEEK2]
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def _history(targets):
    return sorted(
        (r.aggregation_date, r.region, r.product_id, r.total_quantity, r.total_amount, r.average_sale_amount)
        for r in targets.history.read().collect()
    )


def test_two_weeks_load_snapshot_and_publish(spark, batches, work_dir):
    targets = Targets(spark, TableSet(work_dir))
    r1 = run_week(batches, targets, 1, RUN1)
    assert (r1.raw_rows, r1.clean_rows, r1.violations, r1.inserted_rows) == (6, 4, 0, 4)
    assert r1.snapshot_rows == 3 and r1.published_rows == 3
    r2 = run_week(batches, targets, 2, RUN2)
    assert (r2.inserted_rows, r2.snapshot_rows, r2.published_rows) == (2, 4, 4)

    # The stored row of key 3 keeps its first values.
    three = targets.fact.read().filter("sale_id = 3").first()
    assert (three.quantity, three.sale_amount) == (10, 1000.0)
    # Key 2's winner is the leap-day row (earliest date).
    assert targets.fact.read().filter("sale_id = 2").first().sale_date == D(2024, 2, 29)

    assert _history(targets) == [
        (RUN1, "North", 1, 5, 150.5, 75.25),
        (RUN1, "South", 2, 10, 1000.0, 1000.0),
        (RUN1, "West", 1000, 1, 10.0, 10.0),
        (RUN2, "East", 3, 6, 60.0, 60.0),
        (RUN2, "North", 1, 9, 180.0, 60.0),
        (RUN2, "South", 2, 10, 1000.0, 1000.0),
        (RUN2, "West", 1000, 1, 10.0, 10.0),
    ]
    wh = targets.warehouse.read()
    assert wh.count() == 7
    stamps = {r.aggregation_date for r in wh.select("aggregation_date").distinct().collect()}
    assert stamps == {RUN1.replace(microsecond=0), RUN2.replace(microsecond=0)}


def test_full_mode_repeats_the_history_each_publish(spark, batches, work_dir):
    targets = Targets(spark, TableSet(work_dir))
    run_week(batches, targets, 1, RUN1)
    # Start the warehouse over so only full-mode publishes land in it.
    full = TableSet(work_dir).table(spark, "warehouse_full", targets.warehouse.schema)
    assert publish(targets.history, full, targets.staging("p1"), mode="full").received_rows == 3
    run_week(batches, targets, 2, RUN2)
    assert publish(targets.history, full, targets.staging("p2"), mode="full").received_rows == 7
    assert full.count() == 10


def test_rerunning_a_week_changes_nothing(spark, batches, work_dir):
    targets = Targets(spark, TableSet(work_dir))
    run_week(batches, targets, 1, RUN1)
    again = run_week(batches, targets, 1, RUN1)
    assert (again.inserted_rows, again.snapshot_rows, again.published_rows) == (0, 0, 0)
    assert targets.fact.count() == 4
    assert targets.history.count() == 3
    assert targets.warehouse.count() == 3


def test_a_broken_rule_leaves_the_fact_table_unchanged(spark, work_dir):
    # Made-up week: the second key's region has 21 letters.
    rows = [
        (1, 1, 1, 1, D(2024, 1, 1), 10.0, "North", 1, RUN1),
        (2, 1, 1, 1, D(2024, 1, 1), 10.0, "N" * 21, 1, RUN1),
    ]
    batches = spark.createDataFrame(rows, BATCH_SCHEMA)
    targets = Targets(spark, TableSet(work_dir))
    report = run_week(batches, targets, 1, RUN1)
    assert report.violations == 1
    assert (report.inserted_rows, report.snapshot_rows, report.published_rows) == (0, 0, 0)
    assert targets.fact.count() == 0
    assert targets.fact.read().schema == SALE_SCHEMA
    log = targets.run_log.read().filter(F.col("stage") == "load").first()
    assert log.state == "failed"


def test_a_bucketed_fact_table_gives_the_same_weeks_without_shuffling_it(spark, batches, work_dir):
    from ledgerline.operators.load import new_rows

    targets = Targets(spark, TableSet(work_dir), fact_buckets=4)
    r1 = run_week(batches, targets, 1, RUN1)
    r2 = run_week(batches, targets, 2, RUN2)
    assert (r1.inserted_rows, r2.inserted_rows, r2.snapshot_rows) == (4, 2, 4)
    assert _history(targets)[-3] == (RUN2, "North", 1, 9, 180.0, 60.0)
    assert targets.fact.count() == 6

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = new_rows(batches.select("sale_id"), targets.fact.read())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    # Another table object on the same path reattaches to the same files.
    again = Targets(spark, TableSet(work_dir), fact_buckets=4)
    assert again.fact.count() == 6
