"""The warehouse copy of the history: projection, publishing and housekeeping.

The warehouse stores summaries without nulls and with whole-second stamps.
Publishing either copies the entire history (``full``, which repeats rows on
every run) or only the snapshots the warehouse lacks (``new_only``, which is
idempotent and finishes a copy that stopped partway).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import to_warehouse_form, truncate_to_second
from ledgerline.schemas import SUMMARY_COLUMNS
from ledgerline.sources.tables import ParquetTable

PUBLISH_KEYS = ["aggregation_date", "region", "product_id"]

# Target size of one rewritten warehouse file.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def partitions_for(size_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many range partitions give files of about ``target_bytes``."""
    return max(1, -(-size_bytes // target_bytes))


def warehouse_projection(history: DataFrame) -> DataFrame:
    """History rows in warehouse form, one per row, repeats included."""
    return to_warehouse_form(history)


def cluster_by_region(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition by (region, product_id) and sort inside each partition.

    Written out, each file covers one contiguous, non-overlapping key range,
    so Parquet min/max statistics let region filters skip most files.
    """
    keys = ["region", "product_id"]
    parted = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return parted.sortWithinPartitions(*keys)


def rows_to_publish(history: DataFrame, warehouse: DataFrame) -> DataFrame:
    """History rows in warehouse form whose key the warehouse lacks, once per key."""
    form = to_warehouse_form(history)
    held = warehouse.select(*PUBLISH_KEYS).distinct()
    missing = form.join(held, PUBLISH_KEYS, "left_anti")
    w = Window.partitionBy(*PUBLISH_KEYS).orderBy("total_quantity", "total_amount", "average_sale_amount")
    return (
        missing.withColumn("__n", F.row_number().over(w))
        .filter(F.col("__n") == 1)
        .select(*SUMMARY_COLUMNS)
    )


@dataclass
class PublishResult:
    """Rows sent and the rows the warehouse gained, read back from it."""

    sent_rows: int
    received_rows: int

    @property
    def complete(self) -> bool:
        return self.sent_rows == self.received_rows


def publish(history: ParquetTable, warehouse: ParquetTable, staging: ParquetTable,
            mode: str = "new_only", limit: int | None = None) -> PublishResult:
    """Append history rows to the warehouse, sorted by region.

    ``mode="full"`` appends every history row (the whole history, repeats
    included, on every run). ``mode="new_only"`` appends only rows whose
    (aggregation_date, region, product_id) the warehouse lacks. An empty
    history is a reported no-op. ``limit`` publishes a repeatable preview.
    The rows are staged first, so the count sent and the append read the same
    rows even while the warehouse changes.

    ``new_only`` compares every key at every size, reading three columns of
    each side, so late rows of an old stamp and rows that a limited publish
    left out are sent by the next one.
    """
    hist = history.read()
    if hist.isEmpty():
        return PublishResult(0, 0)
    if mode == "full":
        rows = to_warehouse_form(hist)
    elif mode == "new_only":
        held = warehouse.read() if warehouse.exists() else hist.limit(0)
        rows = rows_to_publish(hist, held)
    else:
        raise ValueError(f"unknown publish mode {mode!r}")
    if limit is not None:
        rows = preview(rows, limit).drop("position")
    staged = Observation(f"publish-{uuid.uuid4().hex}")
    staging.overwrite(rows.observe(staged, F.count(F.lit(1)).alias("rows")))
    sent = staged.get["rows"]
    received = warehouse.append(cluster_by_region(staging.read())) if sent else 0
    return PublishResult(sent, received)


def preview(history: DataFrame, n: int = 100) -> DataFrame:
    """The first n rows in a repeatable order, with their position."""
    order = [
        F.col("aggregation_date").asc(),
        F.col("region").asc_nulls_first(),
        F.col("product_id").asc(),
        F.col("total_quantity").asc_nulls_first(),
        F.col("total_amount").asc_nulls_first(),
        F.col("average_sale_amount").asc_nulls_first(),
    ]
    top = history.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def warehouse_dedupe(warehouse: DataFrame) -> DataFrame:
    """One row per distinct warehouse row, with the number of stored copies."""
    return warehouse.groupBy(*SUMMARY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def warehouse_latest_snapshot(warehouse: DataFrame) -> DataFrame:
    """Distinct rows of the warehouse's most recent stamp, with copies."""
    latest = warehouse.select(F.max("aggregation_date")).scalar()
    return warehouse_dedupe(warehouse.filter(F.col("aggregation_date") == latest))


def warehouse_orphans(warehouse: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct warehouse rows that no history row, in warehouse form, equals."""
    known = to_warehouse_form(history).distinct()
    return warehouse_dedupe(warehouse).join(known, SUMMARY_COLUMNS, "left_anti")


def publish_backlog(history: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per history stamp: keys it holds, keys the warehouse has, keys still to publish.

    Keys are (aggregation_date cut to the second, region in warehouse form,
    product_id). Both sides are reduced to distinct keys first, so the one
    join never multiplies rows.
    """
    keys = to_warehouse_form(history).select(*PUBLISH_KEYS).distinct()
    held = warehouse.select(*PUBLISH_KEYS).distinct().withColumn("__held", F.lit(True))
    both = keys.join(held, PUBLISH_KEYS, "left")
    return both.groupBy("aggregation_date").agg(
        F.count(F.lit(1)).alias("history_keys"),
        F.count("__held").alias("published_keys"),
        F.count_if(F.col("__held").isNull()).alias("missing_keys"),
    )


def reconcile_counts(history: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Rows per whole-second stamp on each side, and the warehouse's copies ratio."""
    h = history.groupBy(truncate_to_second("aggregation_date").alias("aggregation_date")).agg(
        F.count(F.lit(1)).alias("history_rows")
    )
    w = warehouse.groupBy("aggregation_date").agg(F.count(F.lit(1)).alias("warehouse_rows"))
    both = h.join(w, "aggregation_date", "full")
    hr = F.coalesce("history_rows", F.lit(0)).cast("bigint")
    wr = F.coalesce("warehouse_rows", F.lit(0)).cast("bigint")
    return both.select(
        "aggregation_date",
        hr.alias("history_rows"),
        wr.alias("warehouse_rows"),
        F.when(hr > 0, wr.cast("double") / hr).alias("copies"),
    )
