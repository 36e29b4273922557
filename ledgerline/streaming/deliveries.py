"""Streaming load, running summary, delivery dedupe and snapshot publishing.

Each job reads its input with ``readStream`` and does its work in
``foreachBatch`` with ordinary DataFrame operations, writing one committed
folder per micro-batch (see ``EpochLog``). State lives in tables on the
shared work root (the fact table, the emitted keys, the summary partials),
not in executor memory, so it survives restarts and grows with the data
without a state-store limit. Within a micro-batch the work is set-based, so
several delivered weeks in one micro-batch give the same result as
processing them one at a time in ``batch_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import region_too_long, winner_order
from ledgerline.operators.clean import batch_winners, keep_first
from ledgerline.operators.load import new_rows
from ledgerline.operators.warehouse import cluster_by_region, rows_to_publish
from ledgerline.operators.aggregate import merge_partials, partials, summary_from_partials
from ledgerline.schemas import (
    BATCH_COLUMNS,
    BATCH_SCHEMA,
    QUARANTINE_SCHEMA,
    SALE_COLUMNS,
    SUMMARY_PARTIALS_SCHEMA,
    SUMMARY_SCHEMA,
)
from ledgerline.sources.tables import ParquetTable, TableSet, path_exists
from ledgerline.streaming.epochs import EpochLog
from ledgerline.streaming.weeks import WholeWeeks

INSERT_SCHEMA = T.StructType(
    [f for f in BATCH_SCHEMA.fields if f.name in SALE_COLUMNS] + [T.StructField("batch_id", T.IntegerType())]
)

# Exact partial sums per group, merged as sales arrive.
PARTIALS_SCHEMA = T.StructType([f for f in SUMMARY_PARTIALS_SCHEMA.fields if f.name != "as_of"])


def table_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table stored as a folder, or as one file in a folder.

    All files that have arrived form one micro-batch, so a week delivered in
    several files is judged as a whole. Set ``files_per_trigger`` only where no
    week is spread over files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _run_weeks(stream: DataFrame, weeks: WholeWeeks, checkpoint: str, week_open: bool) -> None:
    _run_available(stream, lambda batch, epoch: weeks.arrive(batch, epoch, week_open), checkpoint)
    if not week_open:
        weeks.close()


class StreamingLoad:
    """Load deliveries as they arrive, with quarantine, into a fact table.

    A key is inserted at the first delivered week whose winner for it is
    valid (non-null key, region of at most 20 characters), unless the fact
    table already holds it; stored rows never change. With ``summary`` set,
    exact partial sums per region and product are kept current after every
    micro-batch.
    """

    def __init__(self, spark: SparkSession, work: TableSet, fact: ParquetTable, summary: bool = False):
        self.spark = spark
        self.work = work
        self.fact = fact
        self.inserts = EpochLog(spark, work.path("stream_inserts"), INSERT_SCHEMA)
        self.quarantine = EpochLog(spark, work.path("stream_quarantine"), QUARANTINE_SCHEMA)
        self.partials = EpochLog(spark, work.path("summary_partials"), PARTIALS_SCHEMA)
        self.summary = summary
        self.weeks = WholeWeeks(spark, work.path("open_week"), self.handle)

    def _base_partials(self) -> DataFrame:
        base = ParquetTable(self.spark, self.work.path("summary_partials_base"), PARTIALS_SCHEMA)
        if not path_exists(self.spark, f"{base.path}/_SUCCESS"):
            base.overwrite(partials(self.fact.read()))
        return base.read()

    def handle(self, batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*BATCH_COLUMNS)
        null_keys = rows.filter(F.col("sale_id").isNull()).withColumn("reason", F.lit("null_key"))
        winners = batch_winners(rows.filter(F.col("sale_id").isNotNull()))
        too_long = winners.filter(region_too_long("region")).withColumn("reason", F.lit("region_too_long"))
        self.quarantine.write(epoch, null_keys.unionByName(too_long))

        valid = winners.filter(~F.coalesce(region_too_long("region"), F.lit(False)))
        first_valid = keep_first(valid, ["sale_id"], [F.col("batch_id").asc()])
        fresh = new_rows(first_valid, self.fact.read(), delivered=rows)
        inserted = self.inserts.write(epoch, fresh.select(*SALE_COLUMNS, "batch_id"))
        # The fact append is idempotent: keys already stored are skipped.
        missing = new_rows(inserted, self.fact.read())
        self.fact.append(missing.select(*SALE_COLUMNS))

        if self.summary and not self.partials.committed(epoch):
            last = [e for e in self.partials.epochs() if e < epoch]
            state = self._partials_at(last[-1]) if last else self._base_partials()
            self.partials.write(epoch, merge_partials(state, partials(inserted)))

    def _partials_at(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(PARTIALS_SCHEMA).parquet(self.partials.folder(epoch))

    def current_summary(self) -> DataFrame:
        epochs = self.partials.epochs()
        state = self._partials_at(epochs[-1]) if epochs else self._base_partials()
        return summary_from_partials(state)

    def run(self, batches_path: str, checkpoint: str, files_per_trigger: int | None = None, week_open: bool = False) -> None:
        """Load what has arrived. With ``week_open``, the newest week waits for a later run, as more of it may come."""
        if self.summary:
            # The base is the fact table before the stream inserts anything.
            self._base_partials()
        stream = table_stream(self.spark, batches_path, BATCH_SCHEMA, files_per_trigger)
        _run_weeks(stream, self.weeks, checkpoint, week_open)


class StreamingDedupe:
    """Forward each sale_id once: the version from its first delivered batch.

    The emitted keys are the sink itself, so they are remembered for the
    stream's whole span and never expire.
    """

    def __init__(self, spark: SparkSession, work: TableSet):
        self.spark = spark
        self.sink = EpochLog(spark, work.path("deduped_deliveries"), BATCH_SCHEMA)
        self.weeks = WholeWeeks(spark, work.path("open_week_dedupe"), self.handle)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        keyed = batch.select(*BATCH_COLUMNS).filter(F.col("sale_id").isNotNull())
        first = keep_first(keyed, ["sale_id"], winner_order(batch_first=True))
        self.sink.write(epoch, new_rows(first, self.sink.read(before=epoch), delivered=keyed))

    def run(self, batches_path: str, checkpoint: str, week_open: bool = False) -> None:
        """Forward what has arrived; ``week_open`` as for the load."""
        _run_weeks(table_stream(self.spark, batches_path, BATCH_SCHEMA), self.weeks, checkpoint, week_open)

    def result(self) -> DataFrame:
        return self.sink.read()


class StreamingPublish:
    """Publish history snapshots to the warehouse as they are appended, once each."""

    def __init__(self, spark: SparkSession, work: TableSet, warehouse: ParquetTable):
        self.spark = spark
        self.warehouse = warehouse
        self.published = EpochLog(spark, work.path("published"), SUMMARY_SCHEMA)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        rows = rows_to_publish(batch, self.warehouse.read())
        sent = self.published.write(epoch, rows)
        held = self.warehouse.read().select("aggregation_date", "region", "product_id")
        missing = sent.join(held, ["aggregation_date", "region", "product_id"], "left_anti")
        self.warehouse.append(cluster_by_region(missing))

    def run(self, history_path: str, checkpoint: str) -> None:
        _run_available(table_stream(self.spark, history_path, SUMMARY_SCHEMA), self.handle, checkpoint)

    def result(self) -> DataFrame:
        return self.published.read()


__all__ = [
    "StreamingLoad",
    "StreamingDedupe",
    "StreamingPublish",
    "table_stream",
]
