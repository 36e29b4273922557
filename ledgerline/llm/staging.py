"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.sources.tables import new_workspace


def staged(df: DataFrame, label: str) -> DataFrame:
    """The frame written to a new table in the shared work folder, and read back.

    This cuts the lineage: a lost executor costs no more than its current tasks.
    """
    table = new_workspace(df.sparkSession, label).table(df.sparkSession, label)
    df.write.parquet(table.path)
    return df.sparkSession.read.schema(df.schema).parquet(table.path)
