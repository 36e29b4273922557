"""Exactly-once file output for ``foreachBatch`` streams.

Structured Streaming may run a micro-batch again after a failure. Each
micro-batch therefore writes its result to its own folder ``epoch=<id>``;
a folder counts only once its ``_SUCCESS`` marker exists. A replayed epoch
that already committed is not recomputed, and downstream appends are
anti-joined against the target, so a restart never adds anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.tables import ParquetTable, path_exists


class EpochLog:
    """A table made of one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def folder(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch}"

    def committed(self, epoch: int) -> bool:
        return path_exists(self.spark, f"{self.folder(epoch)}/_SUCCESS")

    def write(self, epoch: int, df: DataFrame) -> DataFrame:
        """Write the epoch's rows once; a replay reads the committed rows back."""
        table = ParquetTable(self.spark, self.folder(epoch), self.schema)
        if not self.committed(epoch):
            table.overwrite(df.select(*[f.name for f in self.schema.fields]))
        return table.read()

    def epochs(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("epoch="):
                epoch = int(name.split("=", 1)[1])
                if self.committed(epoch):
                    out.append(epoch)
        return sorted(out)

    def read_one(self, epoch: int) -> DataFrame:
        """The rows of one committed epoch."""
        return self.spark.read.schema(self.schema).parquet(self.folder(epoch))

    def read(self, before: int | None = None) -> DataFrame:
        """All committed epochs' rows (only those before ``before``, if given)."""
        folders = [self.folder(e) for e in self.epochs() if before is None or e < before]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)
