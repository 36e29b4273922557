"""Cleaning delivered sales: one version per key, and the date's text form.

Picking one row per key is a ranked window, ``row_number() == 1``. Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most one row per key: a key holding a third of all rows costs no
more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import winner_order
from ledgerline.schemas import BATCH_COLUMNS, SALE_COLUMNS, SALE_DATE_FORMAT, SALE_SCHEMA

_RANK = "__rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``. Null keys form one key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def batch_winners(batches: DataFrame) -> DataFrame:
    """Within each batch, the winning version of every sale_id."""
    return keep_first(batches, ["batch_id", "sale_id"], winner_order())


def dedupe_by_key(batches: DataFrame) -> DataFrame:
    """One row per sale_id over all deliveries: the first batch's winning version."""
    return keep_first(batches, ["sale_id"], winner_order(batch_first=True))


def format_sale_date(df: DataFrame, pattern: str = SALE_DATE_FORMAT) -> DataFrame:
    """Replace sale_date by its text, keeping the column's position."""
    return df.withColumn("sale_date", F.date_format("sale_date", pattern))


def clean_sales(batches: DataFrame) -> DataFrame:
    """Cleaned deliveries: one winner per (batch_id, sale_id), date as text."""
    winners = batch_winners(batches)
    return format_sale_date(winners).select(*SALE_COLUMNS, "batch_id")


def conform_sales(clean: DataFrame) -> DataFrame:
    """Cleaned rows in fact-table types and order, the date parsed back.

    Parsing is strict: text that is not a valid ``yyyy-MM-dd`` date fails the
    job, as the fact table's DATE column would reject it.
    """
    date = F.to_date(F.col("sale_date"), SALE_DATE_FORMAT)
    strict = F.when(F.col("sale_date").isNull() | date.isNotNull(), date).otherwise(
        F.raise_error(F.concat(F.lit("not a valid sale date: "), F.col("sale_date")))
    )
    cols = {f.name: F.col(f.name).cast(f.dataType) for f in SALE_SCHEMA.fields}
    cols["sale_date"] = strict.cast("date")
    return clean.select(*[cols[c].alias(c) for c in SALE_COLUMNS])


def batch_of(batches: DataFrame, batch_id: int) -> DataFrame:
    """The rows of one delivered batch (the filter reaches the Parquet scan)."""
    return batches.filter(F.col("batch_id") == F.lit(batch_id)).select(*BATCH_COLUMNS)
