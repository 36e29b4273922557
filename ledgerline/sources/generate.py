"""Synthetic weekly sales, reproducible at any scale and partition count.

Each value is drawn from a hash of ``(seed, column name, sale_id)`` rather than
a random stream, so the same ids always get the same values no matter how
``spark.range`` splits them across tasks. The distributions follow the job's
generator: uniform customers, products, quantities, whole-cent amounts, dates
within the year before ``as_of`` and one of four regions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import ntz_literal
from ledgerline.schemas import BATCH_SCHEMA, CANONICAL_REGIONS, GENERATED_SALE_SCHEMA, SALE_COLUMNS

# Value ranges of the generated sales, both ends included.
CUSTOMERS = 100_000
PRODUCTS = 1_000
MAX_QUANTITY = 10
MIN_CENTS, MAX_CENTS = 1_000, 100_000
DAYS_BACK = 365


def _draw(seed: int, column: str) -> Column:
    """A non-negative 60-bit hash of (seed, column, sale_id)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("sale_id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def generate_sales(spark: SparkSession, n: int = 1_000_000, seed: int = 42, as_of: dt.date | None = None,
                   first_id: int = 1, partitions: int | None = None) -> DataFrame:
    """``n`` sales with ids ``first_id`` to ``first_id + n - 1``, no nulls."""
    as_of = as_of or dt.date.today()
    ids = spark.range(first_id, first_id + n, numPartitions=partitions).select(
        F.col("id").alias("sale_id")
    )
    regions = F.array(*[F.lit(r) for r in CANONICAL_REGIONS])
    cols = {
        "sale_id": F.col("sale_id"),
        "customer_id": (1 + _draw(seed, "customer_id") % CUSTOMERS).cast("int"),
        "product_id": (1 + _draw(seed, "product_id") % PRODUCTS).cast("int"),
        "quantity": (1 + _draw(seed, "quantity") % MAX_QUANTITY).cast("int"),
        "sale_date": F.date_sub(F.lit(as_of), (_draw(seed, "sale_date") % (DAYS_BACK + 1)).cast("int")),
        "sale_amount": (MIN_CENTS + _draw(seed, "sale_amount") % (MAX_CENTS - MIN_CENTS + 1)).cast("double") / 100,
        "region": F.element_at(regions, (1 + _draw(seed, "region") % len(CANONICAL_REGIONS)).cast("int")),
    }
    return ids.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in GENERATED_SALE_SCHEMA.fields])


def generated_batch(spark: SparkSession, batch_id: int, run_ts: dt.datetime, n: int = 1_000_000,
                    seed: int = 42, first_id: int = 1) -> DataFrame:
    """A generated week in delivery form, stamped with its batch and run slot."""
    sales = generate_sales(spark, n, seed, run_ts.date(), first_id)
    return sales.select(
        *SALE_COLUMNS,
        F.lit(batch_id).cast("int").alias("batch_id"),
        ntz_literal(run_ts).alias("scheduled_at"),
    ).select(*[f.name for f in BATCH_SCHEMA.fields])
