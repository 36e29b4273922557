"""The weekly run: clean a delivery, load unseen keys, append a snapshot, publish.

Each stage is a Spark job over whole tables; the driver only sequences the
stages and reads back counts. Every stage is idempotent (stored keys are
skipped, a stamp already in the history is not appended again, publishing
only adds missing snapshots), so a run that stopped anywhere can simply be
run again, and ``replay_weeks`` continues from the first unfinished week.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import region_too_long
from ledgerline.operators.clean import batch_of, clean_sales, conform_sales
from ledgerline.operators.load import classify_weeks, held_keys, insert_if_absent, quarantine_load, quarantine_rejected
from ledgerline.operators.snapshots import append_snapshot_incremental
from ledgerline.operators.warehouse import cluster_by_region, publish
from ledgerline.schemas import (
    BATCH_COLUMNS,
    CLEAN_BATCH_SCHEMA,
    QUARANTINE_SCHEMA,
    RUN_TASK_SCHEMA,
    SALE_COLUMNS,
    SALE_SCHEMA,
    STAGES,
    SUMMARY_PARTIALS_SCHEMA,
    SUMMARY_SCHEMA,
)
from ledgerline.sources.generate import generated_batch
from ledgerline.sources.tables import BucketedTable, CommittedTable, LayeredTable, ParquetTable, TableSet


class Targets:
    """The tables a weekly run reads and writes, all in one ``TableSet``.

    With ``base``, the fact, history and warehouse tables are layered: the
    base folder's tables are read but never written, and appends go to
    ``tables``. That runs the job against tables it must leave untouched
    without copying them. Without ``base``, ``fact_buckets`` stores the fact
    table bucketed by sale_id, so the weekly load shuffles only the delivery.
    """

    def __init__(self, spark: SparkSession, tables: TableSet, base: TableSet | None = None,
                 fact_buckets: int | None = None):
        self.spark = spark
        self.tables = tables

        def target(name, schema):
            if base is None:
                return CommittedTable(spark, tables.path(name), schema)
            return LayeredTable(spark, base.path(name), tables.path(name), schema)

        if fact_buckets and base is None:
            # Bucketed by sale_id, the fact table is never shuffled by the weekly anti-join.
            self.fact = BucketedTable(spark, tables.path("fact_sales"), SALE_SCHEMA, "sale_id", fact_buckets)
        else:
            self.fact = target("fact_sales", SALE_SCHEMA)
        self.history = target("summary_history", SUMMARY_SCHEMA)
        self.warehouse = target("warehouse_summary", SUMMARY_SCHEMA)
        self.quarantine = tables.table(spark, "quarantine", QUARANTINE_SCHEMA)
        self.run_log = tables.table(spark, "run_tasks", RUN_TASK_SCHEMA)
        self.clean_output = tables.table(spark, "sales_clean", CLEAN_BATCH_SCHEMA)
        self.partials = tables.table(spark, "summary_partials", SUMMARY_PARTIALS_SCHEMA)

    def staging(self, label: str) -> ParquetTable:
        """A fresh staging table for one step of one run."""
        return ParquetTable(self.spark, self.tables.path(f"_staging/{label}-{uuid.uuid4().hex[:8]}"))

    def ensure(self) -> None:
        for t in (self.fact, self.history, self.warehouse, self.quarantine, self.run_log):
            t.ensure()


class StageLog:
    """Collects one row per stage attempt and appends them to the run log.

    Rows are written together when the run ends or fails (``flush``). Every
    stage is idempotent, so a run killed before its flush only makes the
    restart repeat stages that change nothing.
    """

    def __init__(self, targets: Targets, batch_id: int, logical_date: dt.datetime,
                 attempts: dict[str, int] | None = None):
        self.targets = targets
        self.batch_id = batch_id
        self.logical_date = logical_date
        self.pending: list[tuple] = []
        self.attempts = dict(attempts) if attempts is not None else prior_attempts(targets, [batch_id]).get(batch_id, {})

    def record(self, stage: str, started: dt.datetime, state: str, message: str | None = None) -> None:
        attempt = self.attempts.get(stage, 0) + 1
        self.attempts[stage] = attempt
        row = (
            uuid.uuid4().int >> 65,
            self.batch_id,
            self.logical_date,
            stage,
            attempt,
            started,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            state,
            message,
        )
        self.pending.append(row)

    def fail(self, error: Exception) -> None:
        """Record the stage that the error stopped: the first without a row so far."""
        if len(self.pending) < len(STAGES):
            started = self.pending[-1][6] if self.pending else _now()
            self.record(STAGES[len(self.pending)], started, "failed", str(error) or type(error).__name__)

    def flush(self) -> None:
        if self.pending:
            rows = self.targets.spark.createDataFrame(self.pending, RUN_TASK_SCHEMA)
            self.targets.run_log.append(rows, read_back=False)
            self.pending = []


def prior_attempts(targets: Targets, weeks: list[int]) -> dict[int, dict[str, int]]:
    """Per week and stage, the highest attempt number already logged (one small query)."""
    if not targets.run_log.exists():
        return {}
    rows = (
        targets.run_log.read()
        .filter(F.col("batch_id").isin(weeks))
        .groupBy("batch_id", "stage")
        .agg(F.max("attempt"))
        .collect()
    )
    out: dict[int, dict[str, int]] = {}
    for week, stage, attempt in rows:
        out.setdefault(week, {})[stage] = attempt
    return out


def scheduled_at(batches: DataFrame, batch_id: int) -> dt.datetime:
    """The run slot of a delivered week (the same on every row of the batch)."""
    ts = batch_of(batches, batch_id).agg(F.max("scheduled_at")).first()[0]
    if ts is None:
        raise ValueError(f"no delivery for week {batch_id}")
    return ts


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class WeekReport:
    """What one weekly run did, with counts read back from its targets."""

    batch_id: int
    raw_rows: int = 0
    clean_rows: int = 0
    violations: int = 0
    quarantined_rows: int = 0
    stored_keys: int = 0
    inserted_rows: int = 0
    snapshot_rows: int = 0
    published_rows: int = 0

    def as_dict(self) -> dict:
        return asdict(self)


def _logged(stages):
    """Run a week's stages and always write the stage log, even on failure."""

    def run(batches: DataFrame, targets: Targets, batch_id: int, run_ts: dt.datetime | None = None) -> WeekReport:
        run_ts = run_ts or scheduled_at(batches, batch_id)
        log = StageLog(targets, batch_id, run_ts)
        try:
            return stages(batches, targets, batch_id, run_ts, log)
        except Exception as e:
            log.fail(e)
            raise
        finally:
            log.flush()

    run.__doc__ = stages.__doc__
    run.__name__ = stages.__name__
    return run


@_logged
def run_week(batches: DataFrame, targets: Targets, batch_id: int, run_ts: dt.datetime,
              log: StageLog) -> WeekReport:
    """One week end to end, all or nothing.

    The batch is cleaned (one winner per sale_id, date as text) and written to
    the clean output, conformed back to fact types and checked. If any cleaned
    row has a null key or a region over 20 characters nothing is loaded and
    the snapshot and publish steps are skipped.
    """
    report = WeekReport(batch_id)
    t = _now()
    targets.ensure()
    log.record("create", t, "success")

    # Row counts are observed during the clean write instead of extra scans.
    raw_seen = Observation(f"raw-{uuid.uuid4().hex}")
    clean_seen = Observation(f"clean-{uuid.uuid4().hex}")
    raw = batch_of(batches, batch_id).observe(raw_seen, F.count(F.lit(1)).alias("rows"))
    log.record("generate", _now(), "success")

    t = _now()
    cleaned = clean_sales(raw).observe(
        clean_seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(region_too_long("region") | F.col("sale_id").isNull()).alias("bad"),
    )
    targets.clean_output.overwrite(cleaned)
    report.raw_rows = raw_seen.get["rows"]
    report.clean_rows, report.violations = clean_seen.get["rows"], clean_seen.get["bad"]
    log.record("clean", t, "success")

    t = _now()
    conformed = conform_sales(targets.clean_output.read())
    if report.violations:
        log.record("load", t, "failed", f"{report.violations} cleaned rows break the fact table's rules")
        return report
    loaded = insert_if_absent(conformed, targets.fact, targets.staging("load"))
    report.inserted_rows = loaded.inserted_rows
    log.record("load", t, "success")

    _snapshot_and_publish(targets, run_ts, report, log, loaded.inserted, loaded.inserted_rows)
    return report


@_logged
def run_week_quarantine(batches: DataFrame, targets: Targets, batch_id: int, run_ts: dt.datetime,
                         log: StageLog) -> WeekReport:
    """One week with bad rows quarantined instead of failing the load."""
    report = WeekReport(batch_id)
    t = _now()
    targets.ensure()
    log.record("create", t, "success")
    log.record("generate", _now(), "success")
    log.record("clean", _now(), "success")

    t = _now()
    loaded = quarantine_load(batch_of(batches, batch_id), targets.fact, targets.quarantine,
                             targets.staging("classify"))
    report.raw_rows = loaded.raw_rows
    report.quarantined_rows = loaded.quarantined_rows
    report.stored_keys = loaded.stored_keys
    report.inserted_rows = loaded.inserted_rows
    log.record("load", t, "success")

    _snapshot_and_publish(targets, run_ts, report, log, loaded.inserted, loaded.staged_new)
    return report


def _snapshot_and_publish(targets: Targets, run_ts: dt.datetime, report: WeekReport, log: StageLog,
                          inserted: DataFrame | None, inserted_rows: int) -> None:
    t = _now()
    report.snapshot_rows = append_snapshot_incremental(targets.fact, inserted, targets.history, targets.partials,
                                                       run_ts, inserted_rows=inserted_rows)
    log.record("aggregate", t, "success")

    t = _now()
    result = publish(targets.history, targets.warehouse, targets.staging("publish"), mode="new_only")
    report.published_rows = result.received_rows
    targets.warehouse.merge_runs(cluster_by_region)
    state = "success" if result.complete else "failed"
    log.record("publish", t, state, None if result.complete else "rows sent and received differ")


def finished_weeks(targets: Targets) -> set[int]:
    """Weeks whose every stage has a successful attempt in the run log."""
    if not targets.run_log.exists():
        return set()
    done = (
        targets.run_log.read()
        .filter(F.col("state") == "success")
        .groupBy("batch_id")
        .agg(F.count_distinct("stage").alias("n"))
        .filter(F.col("n") == len(STAGES))
    )
    return {r.batch_id for r in done.collect()}


def replay_weeks(batches: DataFrame, targets: Targets, weeks: list[int] | None = None) -> list[WeekReport]:
    """Run every pending week in order with quarantine, skipping finished weeks.

    The result equals running ``run_week_quarantine`` week after week, but the
    heavy work is done once: all pending deliveries are classified in one pass
    (one dedupe, one anti-join against the fact table), and each week then
    appends its own slice, its snapshot (from running partial sums) and its
    publish. After a stop, calling it again continues from the first week the
    run log does not show as finished; the classification is recomputed
    against the fact table as the stop left it, so nothing is inserted twice.
    """
    if weeks is None:
        weeks = sorted(r.batch_id for r in batches.select("batch_id").distinct().collect())
    done = finished_weeks(targets)
    pending = [b for b in weeks if b not in done]
    if not pending:
        return []
    targets.ensure()
    rows = batches.filter(F.col("batch_id").isin(pending)).select(*BATCH_COLUMNS)
    delivered = {r[0]: r for r in rows.groupBy("batch_id").agg(F.max("scheduled_at").alias("slot"), F.count("*").alias("rows")).collect()}
    staging = targets.staging("replay-classify")
    # Each week then reads only its own slice.
    held = held_keys(rows, targets.fact.read(), sum(r.rows for r in delivered.values()))
    staging.overwrite(classify_weeks(rows, held), partition_by=["batch_id", "status"])
    staged = staging.read()
    counts = {(r[0], r[1]): r[2] for r in staged.groupBy("batch_id", "status").count().collect()}

    reports = []
    attempts = prior_attempts(targets, pending)
    for b in pending:
        run_ts = delivered[b].slot
        log = StageLog(targets, b, run_ts, attempts.get(b, {}))
        try:
            report = WeekReport(b, raw_rows=delivered[b].rows)
            for stage in ("create", "generate", "clean"):
                log.record(stage, _now(), "success")
            t = _now()
            week = staged.filter(F.col("batch_id") == b)
            report.quarantined_rows = counts.get((b, "null_key"), 0) + counts.get((b, "region_too_long"), 0)
            report.stored_keys = counts.get((b, "stored"), 0)
            if report.quarantined_rows:
                quarantine_rejected(week, targets.quarantine)
            new = week.filter(F.col("status") == "new").select(*SALE_COLUMNS)
            staged_new = counts.get((b, "new"), 0)
            report.inserted_rows = targets.fact.append(new) if staged_new else 0
            log.record("load", t, "success")
            _snapshot_and_publish(targets, run_ts, report, log, new, staged_new)
        except Exception as e:
            log.fail(e)
            raise
        finally:
            log.flush()
        reports.append(report)
    return reports


def run_generated_week(spark: SparkSession, targets: Targets, batch_id: int, run_ts: dt.datetime,
                       n: int = 1_000_000, seed: int = 42, first_id: int = 1) -> WeekReport:
    """A whole week on generated sales: generate the delivery, then run it.

    The generated batch is written to the raw sales output first (the
    ``generate`` stage), then cleaned, loaded, summarised and published by
    ``run_week``. With the same ids every week, only the first run loads any
    sales; pass a new ``first_id`` to make later weeks new.
    """
    raw = targets.tables.table(spark, "sales_raw")
    raw.overwrite(generated_batch(spark, batch_id, run_ts, n, seed, first_id))
    return run_week(raw.read(), targets, batch_id, run_ts)


__all__ = [
    "Targets",
    "StageLog",
    "WeekReport",
    "run_week",
    "run_week_quarantine",
    "replay_weeks",
    "scheduled_at",
    "finished_weeks",
    "run_generated_week",
]
