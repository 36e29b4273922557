"""Reports over the summary history and the warehouse copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import snapshots, validate, warehouse
from ledgerline.schemas import SUMMARY_SCHEMA
from ledgerline.sources.tables import ParquetTable, TableSet, new_workspace, path_bytes


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(tables_dir).read(spark, "summary_history")


def _warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(tables_dir).read(spark, "warehouse_summary")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent snapshot, one row per region and product."""
    return snapshots.latest_snapshot(_history(spark, tables_dir))


def snapshot_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each group between consecutive cumulative snapshots."""
    return snapshots.snapshot_deltas(_history(spark, tables_dir))


def region_snapshot_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and region: totals and the change since the previous snapshot."""
    return snapshots.region_snapshot_trend(_history(spark, tables_dir))


def snapshot_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, groups, repeats and totals of each snapshot."""
    return snapshots.snapshot_sizes(_history(spark, tables_dir))


def repeated_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots appended again by a retry, with the stamp they repeat."""
    return snapshots.repeated_snapshots(_history(spark, tables_dir))


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without repeats, written to a new table and read back."""
    out = ParquetTable(spark, new_workspace(spark, "compact").path("summary_history"), SUMMARY_SCHEMA)
    out.overwrite(snapshots.compact_history(_history(spark, tables_dir)))
    return out.read()


def history_vs_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot against a fresh summary of the facts."""
    return snapshots.history_vs_fact(_history(spark, tables_dir), TableSet(tables_dir).read(spark, "fact_sales"))


def warehouse_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows in the warehouse's non-null, whole-second form."""
    return warehouse.warehouse_projection(_history(spark, tables_dir))


def warehouse_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct warehouse rows with their number of copies."""
    return warehouse.warehouse_dedupe(_warehouse(spark, tables_dir))


def warehouse_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse's most recent stamp, distinct rows with copies."""
    return warehouse.warehouse_latest_snapshot(_warehouse(spark, tables_dir))


def warehouse_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows that match no history row."""
    return warehouse.warehouse_orphans(_warehouse(spark, tables_dir), _history(spark, tables_dir))


def publish_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history snapshot, the keys the warehouse still lacks."""
    return warehouse.publish_backlog(_history(spark, tables_dir), _warehouse(spark, tables_dir))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and warehouse row counts per whole-second stamp."""
    return warehouse.reconcile_counts(_history(spark, tables_dir), _warehouse(spark, tables_dir))


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 history rows in a repeatable order."""
    return warehouse.preview(_history(spark, tables_dir), 100)


def validate_publishable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows holding nulls the warehouse rejects, one row per broken rule."""
    return validate.validate_publishable(_history(spark, tables_dir))


def cluster_warehouse_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse rewritten range-partitioned and sorted by region and product."""
    out = ParquetTable(spark, new_workspace(spark, "cluster").path("warehouse_summary"), SUMMARY_SCHEMA)
    source = TableSet(tables_dir).path("warehouse_summary")
    parts = warehouse.partitions_for(path_bytes(spark, source))
    out.overwrite(warehouse.cluster_by_region(_warehouse(spark, tables_dir), parts))
    return out.read()
