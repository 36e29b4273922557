"""Reading delivered sale batches under their declared schema.

Spark's Parquet reader fills a column that a file lacks with nulls and widens
some types silently. A delivery with a missing or retyped column must fail
instead, so every file's footer is checked against the declared schema first.
The check runs as a Spark job over the list of files (footers are read in the
tasks with Arrow), so it scales with the number of files, not the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schemas import BATCH_SCHEMA

# Arrow type names accepted for each Spark type of a declared column.
_ARROW_NAMES = {
    T.LongType(): {"int64"},
    T.IntegerType(): {"int32"},
    T.DoubleType(): {"double"},
    T.StringType(): {"string", "large_string"},
    T.DateType(): {"date32[day]"},
    T.TimestampNTZType(): {"timestamp[us]", "timestamp[ns]", "timestamp[ms]"},
}


# Hadoop's names for object stores that Arrow knows under another scheme.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(uri: str) -> str:
    """The same location in the form Arrow's file systems accept."""
    scheme, sep, rest = uri.partition("://")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}{sep}{rest}" if sep else uri


def _footer_mismatches(declared: list[tuple[str, str]]):
    """The per-partition check, self-contained so executors need not import this package."""
    expected = dict(declared)
    schemes = dict(_ARROW_SCHEMES)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in batches:
            out = []
            for uri in pdf["file"]:
                scheme, sep, rest = uri.partition("://")
                location = f"{schemes.get(scheme, scheme)}{sep}{rest}" if sep else uri
                fs, path = pafs.FileSystem.from_uri(location)
                found = {f.name: str(f.type) for f in pq.read_schema(path, filesystem=fs)}
                for name, kinds in expected.items():
                    if name not in found:
                        out.append((uri, f"missing column {name}"))
                    elif found[name] not in kinds.split("|"):
                        out.append((uri, f"column {name} is {found[name]}"))
            yield pandas.DataFrame(out, columns=["file", "problem"])

    return check


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per (file, problem) where a file breaks the declared schema."""
    files = spark.read.parquet(path).inputFiles()
    declared = [(f.name, "|".join(sorted(_ARROW_NAMES[f.dataType]))) for f in schema.fields]
    listing = spark.createDataFrame([(f,) for f in files], "file string")
    return listing.repartition(max(1, min(len(files), 1024))).mapInPandas(
        _footer_mismatches(declared), "file string, problem string"
    )


def read_sale_batches(spark: SparkSession, path: str, schema: T.StructType = BATCH_SCHEMA) -> DataFrame:
    """All delivered rows, unchanged, after every file passed the schema check."""
    problems = check_files(spark, path, schema).limit(5).collect()
    if problems:
        detail = "; ".join(f"{r.file}: {r.problem}" for r in problems)
        raise ValueError(f"sale batches do not match the declared schema: {detail}")
    return spark.read.schema(schema).parquet(path)
