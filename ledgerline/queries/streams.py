"""Streaming jobs over the deliveries and the history, run until the input is drained.

Each job layers the table it appends to over a fresh workspace (reads see
the given table, appends land in the workspace), runs its stream with an
``availableNow`` trigger and a checkpoint there, and returns what the stream
produced. Rerunning a stream from the same checkpoint adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import SALE_SCHEMA, SUMMARY_SCHEMA
from ledgerline.sources.tables import LayeredTable, TableSet, new_workspace
from ledgerline.streaming.deliveries import StreamingDedupe, StreamingLoad, StreamingPublish


def _load(spark: SparkSession, tables_dir: str, label: str, summary: bool) -> StreamingLoad:
    ws = new_workspace(spark, label)
    fact = LayeredTable(spark, TableSet(tables_dir).path("fact_sales"), ws.path("fact_sales"), SALE_SCHEMA)
    job = StreamingLoad(spark, ws, fact, summary=summary)
    job.run(TableSet(tables_dir).path("sale_batches"), ws.path("_checkpoint"))
    return job


def stream_load_new_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the streaming load inserted, with the week that delivered it."""
    return _load(spark, tables_dir, "stream-load", summary=False).inserts.read()


def stream_running_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region-by-product summary kept current while sales stream in."""
    return _load(spark, tables_dir, "stream-summary", summary=True).current_summary()


def stream_dedupe_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale_id once, from its first delivered batch."""
    ws = new_workspace(spark, "stream-dedupe")
    job = StreamingDedupe(spark, ws)
    job.run(TableSet(tables_dir).path("sale_batches"), ws.path("_checkpoint"))
    return job.result()


def stream_publish_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History snapshots published to the warehouse's layer as they stream in."""
    ws = new_workspace(spark, "stream-publish")
    warehouse = LayeredTable(spark, TableSet(tables_dir).path("warehouse_summary"), ws.path("warehouse_summary"),
                             SUMMARY_SCHEMA)
    job = StreamingPublish(spark, ws, warehouse)
    job.run(TableSet(tables_dir).path("summary_history"), ws.path("_checkpoint"))
    return job.result()
