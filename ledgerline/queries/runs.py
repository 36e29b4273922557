"""Weekly runs and their steps, layered over the stored tables.

Steps that write (load, append, publish) never touch the tables they are
given. Each job gets a fresh workspace under the shared work root; its
targets read the given tables plus what the job appended, and appends land
in the workspace only, so nothing is copied. The returned frame reads its
result back from the targets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import ntz_literal
from ledgerline.operators import clean, runs
from ledgerline.operators.load import insert_if_absent, quarantine_load
from ledgerline.operators.snapshots import append_snapshot as append_snapshot_op
from ledgerline.operators.warehouse import publish
from ledgerline.plans.weekly import Targets, replay_weeks, run_week, run_week_quarantine, scheduled_at
from ledgerline.schemas import SALE_COLUMNS, TARGET_SCHEMAS
from ledgerline.sources.tables import TableSet, new_workspace

DEFAULT_WEEK = 7

TARGET_NAMES = ["fact_sales", "summary_history", "warehouse_summary"]


def _targets(spark: SparkSession, tables_dir: str, label: str) -> Targets:
    return Targets(spark, new_workspace(spark, label), base=TableSet(tables_dir))


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(tables_dir).read(spark, "sale_batches")


def run_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly run: attempts, failures, retries, time span and outcome."""
    return runs.run_attempt_summary(TableSet(tables_dir).read(spark, "run_tasks"))


def resume_from_failed_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each unfinished week, the first stage that must run again."""
    return runs.resume_from_failed_stage(TableSet(tables_dir).read(spark, "run_tasks"), _batches(spark, tables_dir))


WEEK_REPORT = T.StructType(
    [T.StructField("batch_id", T.IntegerType())]
    + [T.StructField(n, T.LongType()) for n in
       ["raw_rows", "clean_rows", "violations", "quarantined_rows", "stored_keys",
        "inserted_rows", "snapshot_rows", "published_rows"]]
)


def _report(spark: SparkSession, reports: list, columns: list[str]) -> DataFrame:
    df = spark.createDataFrame([tuple(r.as_dict()[f.name] for f in WEEK_REPORT.fields) for r in reports],
                               WEEK_REPORT)
    return df.select(*columns)


def weekly_run(spark: SparkSession, tables_dir: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """One pending week end to end, all or nothing, layered over the given tables."""
    targets = _targets(spark, tables_dir, f"weekly-run-{week}")
    report = run_week(_batches(spark, tables_dir), targets, week)
    return _report(spark, [report], ["batch_id", "raw_rows", "clean_rows", "violations", "inserted_rows",
                                     "snapshot_rows", "published_rows"])


def weekly_run_quarantine(spark: SparkSession, tables_dir: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """One pending week with bad rows quarantined, layered over the given tables."""
    targets = _targets(spark, tables_dir, f"weekly-quarantine-{week}")
    report = run_week_quarantine(_batches(spark, tables_dir), targets, week)
    return _report(spark, [report], ["batch_id", "raw_rows", "quarantined_rows", "stored_keys", "inserted_rows",
                                     "snapshot_rows", "published_rows"])


def replay_pending_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered week in order with quarantine; the snapshots it appends."""
    targets = _targets(spark, tables_dir, "replay")
    batches = _batches(spark, tables_dir)
    reports = replay_weeks(batches, targets)
    stamps = [scheduled_at(batches, r.batch_id) for r in reports]
    history = targets.history.read()
    appended = history.filter(F.col("aggregation_date").isin([ntz_literal(s) for s in stamps]))
    return appended.select("aggregation_date", *[c for c in history.columns if c != "aggregation_date"])


def rerun_is_idempotent(spark: SparkSession, tables_dir: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """Run a week twice with the same run time and report both attempts."""
    targets = _targets(spark, tables_dir, f"rerun-{week}")
    batches = _batches(spark, tables_dir)
    run_ts = scheduled_at(batches, week)
    rows = []
    for attempt in (1, 2):
        r = run_week_quarantine(batches, targets, week, run_ts)
        rows.append((attempt, r.inserted_rows, r.snapshot_rows, r.published_rows,
                     targets.fact.count(), targets.history.count(), targets.warehouse.count()))
    schema = ("attempt int, inserted_rows bigint, snapshot_rows bigint, published_rows bigint, "
              "fact_rows bigint, history_rows bigint, warehouse_rows bigint")
    return spark.createDataFrame(rows, schema)


def load_new_sales(spark: SparkSession, tables_dir: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """Insert one cleaned week's unseen keys all or nothing; counts per rule."""
    targets = _targets(spark, tables_dir, f"load-{week}")
    cleaned = clean.clean_sales(clean.batch_of(_batches(spark, tables_dir), week))
    conformed = targets.staging("conformed")
    conformed.overwrite(clean.conform_sales(cleaned))
    result = insert_if_absent(conformed.read(), targets.fact, targets.staging("load"))
    rows = [(rule, getattr(result, rule), result.inserted_rows)
            for rule in ("region_too_long", "null_key", "repeated_key")]
    return spark.createDataFrame(rows, "rule string, violations bigint, inserted_rows bigint")


def load_with_quarantine(spark: SparkSession, tables_dir: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """Insert one week's valid unseen winners; the rows appended to the fact table."""
    targets = _targets(spark, tables_dir, f"quarantine-load-{week}")
    targets.quarantine.ensure()
    staging = targets.staging("classify")
    quarantine_load(clean.batch_of(_batches(spark, tables_dir), week), targets.fact, targets.quarantine, staging)
    return staging.read().filter(F.col("status") == "new").select(*SALE_COLUMNS)


# The run time the single-step snapshot uses: week 7's slot.
DEFAULT_RUN_TS = dt.datetime(2026, 9, 1, 12, 45, 0)


def append_snapshot(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Summarise the fact table, stamp it and append it to the history's layer once."""
    targets = _targets(spark, tables_dir, "append-snapshot")
    return append_snapshot_op(targets.fact.read(), targets.history, run_ts)


def _publish(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    targets = _targets(spark, tables_dir, f"publish-{mode}")
    staging = targets.staging("publish")
    result = publish(targets.history, targets.warehouse, staging, mode=mode)
    if not result.complete:
        raise RuntimeError(f"published {result.sent_rows} rows but the warehouse gained {result.received_rows}")
    if result.sent_rows == 0:
        return targets.history.read().limit(0)
    return staging.read()


def publish_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the entire history to the warehouse's layer; the rows appended."""
    return _publish(spark, tables_dir, "full")


def publish_new_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append only the snapshots the warehouse lacks, to its layer; the rows appended."""
    return _publish(spark, tables_dir, "new_only")


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the fact, history and warehouse tables where missing; keep the rest.

    Runs against the given folder: existing tables are only counted, never
    rewritten, so nothing is written when all three exist.
    """
    tables = TableSet(tables_dir)
    rows = []
    for name in TARGET_NAMES:
        t = tables.table(spark, name, TARGET_SCHEMAS[name])
        existed = t.ensure()
        rows.append((name, existed, t.count()))
    return spark.createDataFrame(rows, "table_name string, existed boolean, rows bigint")
