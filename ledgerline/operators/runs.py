"""The stage log of the weekly runs: summaries and restart planning.

A week runs the stages create, generate, clean, load, aggregate and publish
in that order. The log holds one row per stage attempt; a row may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import STAGES


def _attempts(run_tasks: DataFrame) -> DataFrame:
    """Each attempt once: repeated log rows carry the same attempt_id."""
    return run_tasks.dropDuplicates(["attempt_id"])


def _first_not_done(done_stages: F.Column) -> F.Column:
    """The first stage, in run order, missing from an array of succeeded stages."""
    pending = F.filter(F.array(*[F.lit(s) for s in STAGES]), lambda s: ~F.array_contains(done_stages, s))
    return F.get(pending, 0)


def _stage_status(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("batch_id", "stage").agg(
        F.count(F.lit(1)).alias("tries"),
        F.max(F.col("state") == "success").alias("done"),
        F.max_by("state", "attempt").alias("last_state"),
    )


def run_attempt_summary(run_tasks: DataFrame) -> DataFrame:
    """Per week: attempts, failures, retried stages, time span and outcome."""
    attempts = _attempts(run_tasks)
    per_week = attempts.groupBy("batch_id").agg(
        F.count("started_at").alias("attempts"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    )
    stages = _stage_status(attempts).groupBy("batch_id").agg(
        F.count_if(F.col("tries") > 1).alias("retried_stages"),
        F.collect_set(F.when(F.col("done"), F.col("stage"))).alias("__done"),
    )
    return per_week.join(stages, "batch_id").select(
        "batch_id",
        "attempts",
        "failed",
        "retried_stages",
        "first_start",
        "last_end",
        F.coalesce(_first_not_done(F.col("__done")), F.lit("success")).alias("outcome"),
    )


def resume_from_failed_stage(run_tasks: DataFrame, batches: DataFrame) -> DataFrame:
    """For each week not finished, the first stage to run again.

    Weeks with attempts restart at the first stage without a success; weeks
    delivered but never run restart at ``create``; finished weeks are left out.
    """
    status = _stage_status(_attempts(run_tasks))
    per_week = status.groupBy("batch_id").agg(
        F.collect_set(F.when(F.col("done"), F.col("stage"))).alias("__done")
    )
    restart = per_week.select("batch_id", _first_not_done(F.col("__done")).alias("restart_stage")).filter(
        F.col("restart_stage").isNotNull()
    )
    last = status.select(
        "batch_id", F.col("stage").alias("restart_stage"), F.col("last_state").alias("last_attempt_state")
    )
    logged = restart.join(last, ["batch_id", "restart_stage"], "left")
    delivered = batches.select("batch_id").distinct()
    never_run = delivered.join(run_tasks.select("batch_id").distinct(), "batch_id", "left_anti").select(
        "batch_id", F.lit(STAGES[0]).alias("restart_stage"), F.lit(None).cast("string").alias("last_attempt_state")
    )
    return logged.select("batch_id", "restart_stage", "last_attempt_state").unionByName(never_run)
