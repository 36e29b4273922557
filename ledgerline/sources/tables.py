"""Parquet table locations: reading, creating, appending and overwriting.

A table is a folder (or a single file) of Parquet. A ``TableSet`` maps table
names to ``<root>/<name>.parquet``, the layout the job's inputs and outputs use.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.session import shared_work_root


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file-system metadata only)."""
    p, fs = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``, as ``inputFiles()`` reports it."""
    p, fs = _fs_path(spark, path)
    return str(fs.makeQualified(p).toUri().toString())


@dataclass(frozen=True)
class TableSet:
    """Tables stored as ``<root>/<name>.parquet``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> ParquetTable:
        return ParquetTable(spark, self.path(name), schema)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


class ParquetTable:
    """One Parquet table at a path, with the write modes the job needs.

    ``append`` adds files and never touches existing ones. ``overwrite`` refuses
    a destination that holds any file the written frame reads, since Spark
    would delete the input before reading it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def ensure(self) -> bool:
        """Create the table empty, with the declared schema, when it is missing.

        Returns whether it existed. An existing table is never rewritten.
        """
        if self.exists():
            return True
        if self.schema is None:
            raise ValueError(f"no schema declared for missing table {self.path}")
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.path)
        return False

    def read(self) -> DataFrame:
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(self.path)
        return self.spark.read.parquet(self.path)

    def count(self) -> int:
        return self.read().count() if self.exists() else 0

    def size_bytes(self) -> int:
        """Bytes on storage (file-system metadata only)."""
        return path_bytes(self.spark, self.path)

    def data_files(self) -> set[str]:
        """The table's Parquet files (a listing; no file is opened)."""
        if not path_exists(self.spark, self.path):
            return set()
        p, fs = _fs_path(self.spark, self.path)
        status = fs.getFileStatus(p)
        if not status.isDirectory():
            return {str(status.getPath().toString())}
        return {
            str(f.getPath().toString())
            for f in fs.listStatus(p)
            if f.isFile() and f.getPath().getName().endswith(".parquet")
        }

    def append(self, df: DataFrame, read_back: bool = True) -> int | None:
        """Append the rows and return how many the table gained, read back.

        Only the files this write added are read back (their footers give the
        count), so the cost does not grow with the table. With
        ``read_back=False`` nothing is counted and None is returned.
        """
        cols = [f.name for f in self.schema.fields] if self.schema is not None else df.columns
        if not read_back:
            df.select(*cols).write.mode("append").parquet(self.path)
            return None
        before = self.data_files()
        df.select(*cols).write.mode("append").parquet(self.path)
        added = sorted(self.data_files() - before)
        if not added:
            return 0
        reader = self.spark.read.schema(self.schema) if self.schema is not None else self.spark.read
        return reader.parquet(*added).count()

    def overwrite(self, df: DataFrame, partition_by: list[str] | None = None) -> None:
        dest = qualified(self.spark, self.path).rstrip("/") + "/"
        for f in df.inputFiles():
            if f.startswith(dest) or f == dest.rstrip("/"):
                raise ValueError(f"refusing to overwrite {self.path}: the frame reads {f} from it")
        df.write.mode("overwrite").parquet(self.path, partitionBy=partition_by)


@dataclass(frozen=True)
class Run:
    """One committed append: its folder in the table, its rows, and the runs whose rows it took over."""

    folder: str
    rows: int
    replaces: tuple[str, ...] = ()


class CommittedTable(ParquetTable):
    """A Parquet table whose appends appear whole or not at all.

    Each append writes a folder of its own and then adds one record to the list in
    ``_commits``, which readers follow. What a stopped append left is in no record,
    so nobody reads it. Records hold the row counts, so counting scans no data. A
    record's number can be taken once only: two writers never overwrite each other.

    Files that lie in the table's folder itself, such as those of a plain table,
    belong to it too. The first append counts them once.
    """

    PLAIN = "."

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        super().__init__(spark, path, schema)
        self._known: dict[str, Run | None] = {}

    def _plain_path(self) -> str:
        return self.path

    def _records(self) -> list[Run]:
        """All complete records, the oldest first."""
        folder, fs = _fs_path(self.spark, f"{self.path}/_commits")
        files = {f.getPath().getName(): f.getPath() for f in fs.listStatus(folder)} if fs.exists(folder) else {}
        for name in files.keys() - self._known.keys():
            stream = fs.open(files[name])
            line = stream.readLine()
            stream.close()
            if line and line.endswith("}"):  # else its writer is not done, or never will be
                record = json.loads(line)
                self._known[name] = Run(record["folder"], record["rows"], tuple(record["replaces"]))
        return [self._known[name] for name in sorted(files) if name in self._known]

    def _commit(self, run: Run) -> None:
        line = json.dumps({"folder": run.folder, "rows": run.rows, "replaces": run.replaces})
        folder, fs = _fs_path(self.spark, f"{self.path}/_commits")
        number = 1 + max((int(f.getPath().getName()) for f in fs.listStatus(folder)), default=0) if fs.exists(folder) else 1
        while True:
            record, _ = _fs_path(self.spark, f"{self.path}/_commits/{number:010d}")
            try:
                stream = fs.create(record, False)
            except Py4JJavaError:
                if not fs.exists(record):
                    raise
                number += 1  # another writer was faster
                continue
            stream.writeBytes(line)
            stream.close()
            return

    def ensure(self) -> bool:
        if path_exists(self.spark, f"{self.path}/_layout"):
            raise ValueError(f"the rows of {self.path} are in buckets; open it as a BucketedTable")
        return super().ensure()

    def runs(self) -> list[Run]:
        """The committed appends that hold rows now, the oldest first."""
        records = self._records()
        replaced = {folder for r in records for folder in r.replaces}
        return [r for r in records if r.folder not in replaced and r.folder != self.PLAIN]

    def _plain_rows(self) -> int:
        return self.spark.read.schema(self.schema).parquet(self._plain_path()).count() if path_exists(self.spark, self._plain_path()) else 0

    def _read_runs(self, runs: list[Run]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{r.folder}" for r in runs])

    def read(self) -> DataFrame:
        plain = [self._plain_path()] if path_exists(self.spark, self._plain_path()) else []
        return self.spark.read.schema(self.schema).parquet(*plain, *[f"{self.path}/{r.folder}" for r in self.runs()])

    def count(self) -> int:
        counted = [r.rows for r in self._records() if r.folder == self.PLAIN]
        return (counted[0] if counted else self._plain_rows()) + sum(r.rows for r in self.runs())

    def _write_run(self, df: DataFrame) -> Run:
        folder = f"run-{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(f"{self.path}/{folder}")
        return Run(folder, self._read_runs([Run(folder, 0)]).count())

    def append(self, df: DataFrame, read_back: bool = True) -> int:
        """Append the rows in one step and return how many they are, read back from the run's own folder."""
        run = self._write_run(df)
        if not any(r.folder == self.PLAIN for r in self._records()):
            self._commit(Run(self.PLAIN, self._plain_rows()))
        if run.rows:
            self._commit(run)
        return run.rows

    def merge_runs(self, arrange: Callable[[DataFrame], DataFrame], least: int = 4) -> int:
        """Rewrite the newest appends as one, in the layout that ``arrange`` gives; how many were merged.

        An append joins the newer ones unless it holds over twice their rows, and
        fewer than ``least`` are left alone. So a table of n equal appends keeps a
        number of runs that grows with log n, and so does how often a row is
        rewritten. Readers at work keep their files: the merged folders stay.
        """
        merged, rows = [], 0
        for run in reversed(self.runs()):
            if merged and run.rows > 2 * rows:
                break
            merged, rows = [*merged, run], rows + run.rows
        if len(merged) < least:
            return 0
        whole = self._write_run(arrange(self._read_runs(merged)))
        if whole.rows != rows:
            raise RuntimeError(f"merging {self.path} gave {whole.rows} rows instead of {rows}")
        self._commit(Run(whole.folder, rows, tuple(r.folder for r in merged)))
        return len(merged)

    def overwrite(self, df: DataFrame, partition_by: list[str] | None = None) -> None:
        raise ValueError(f"{self.path} only takes appends")


class LayeredTable(CommittedTable):
    """A read-only base table with an append-only layer on top.

    Reads see the base and everything appended since, in one scan; appends go
    to the layer only. A job can therefore run its appends against a table it
    must not modify without copying it first, whatever the table's size.
    """

    def __init__(self, spark: SparkSession, base: str, layer: str, schema: T.StructType):
        super().__init__(spark, layer, schema)
        self.base = base

    def _plain_path(self) -> str:
        return self.base if path_exists(self.spark, self.base) else self.path

    def exists(self) -> bool:
        return path_exists(self.spark, self.base) or path_exists(self.spark, self.path)

    def ensure(self) -> bool:
        if path_exists(self.spark, self.base):
            return True
        return super().ensure()

    def size_bytes(self) -> int:
        return path_bytes(self.spark, self.base) + path_bytes(self.spark, self.path)


class BucketedTable(ParquetTable):
    """A Parquet table hash-bucketed on one key, registered in the session catalog.

    Joins on the key then read the table without shuffling it: only the
    other side is shuffled into the bucket layout. For a fact table that only
    grows, this keeps the weekly anti-join from moving the whole key column
    across the network. The table is registered (``CREATE TABLE IF NOT
    EXISTS ... LOCATION``) under a name derived from its path, so any session
    can reattach to the same files; appends are shuffled into the buckets
    first, so each append writes one file per bucket.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int):
        super().__init__(spark, path, schema)
        self.key = key
        self.buckets = buckets
        self.layout = f"{path}/_layout/{key}-{buckets}"
        self.name: str | None = None

    def _folder(self) -> str | None:
        """The folder of the finished buckets."""
        marker, fs = _fs_path(self.spark, self.layout)
        if not fs.exists(marker):
            return None
        stream = fs.open(marker)
        name = stream.readLine()
        stream.close()
        return f"{self.path}/{name}"

    def _attach(self, folder: str) -> str:
        """The catalog's name for the buckets in ``folder``."""
        location = qualified(self.spark, folder)
        name = f"ledgerline_bucketed_{hashlib.sha1(location.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        escaped = location.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{escaped}'"
        )
        return name

    def _register(self) -> None:
        if self.name:
            return
        folder = self._folder()
        if folder is None:
            made = f"buckets-{uuid.uuid4().hex}"
            held = CommittedTable(self.spark, self.path, self.schema)
            rows = held.read() if held.exists() else self.spark.createDataFrame([], self.schema)
            self._insert(self._attach(f"{self.path}/{made}"), rows)
            marker, fs = _fs_path(self.spark, self.layout)
            stream = fs.create(marker, False)
            stream.writeBytes(made)
            stream.close()
            folder = f"{self.path}/{made}"
        self.name = self._attach(folder)

    def _insert(self, name: str, df: DataFrame) -> None:
        columns = [f.name for f in self.schema.fields]
        df.select(*columns).repartition(self.buckets, self.key).write.insertInto(name)

    def ensure(self) -> bool:
        existed = self.exists()
        self._register()
        return existed

    def read(self) -> DataFrame:
        self._register()
        return self.spark.table(self.name).select(*[f.name for f in self.schema.fields])

    def append(self, df: DataFrame, read_back: bool = True) -> int | None:
        self._register()
        stored = ParquetTable(self.spark, self._folder(), self.schema)
        before = stored.data_files() if read_back else set()
        self._insert(self.name, df)
        if not read_back:
            return None
        added = sorted(stored.data_files() - before)
        return self.spark.read.schema(self.schema).parquet(*added).count() if added else 0

    def overwrite(self, df: DataFrame) -> None:
        raise ValueError(f"{self.path} only takes appends")


def new_workspace(spark: SparkSession, label: str) -> TableSet:
    """A fresh, uniquely named folder of tables under the shared work root."""
    root = f"{shared_work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    return TableSet(root)


def copy_tables(spark: SparkSession, source: TableSet, target: TableSet, names: list[str]) -> None:
    """Copy tables into another set, so a job can append to them safely."""
    for name in names:
        spark.read.parquet(source.path(name)).write.mode("errorifexists").parquet(target.path(name))
