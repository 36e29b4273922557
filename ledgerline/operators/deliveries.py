"""Profiles of the raw deliveries: repeats, conflicting versions, resends, lateness, spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import region_too_long
from ledgerline.operators.clean import batch_winners
from ledgerline.schemas import BATCH_COLUMNS, CANONICAL_REGIONS, SALE_VALUE_COLUMNS

# Age of a sale at delivery, in days, up to which it counts as on time.
ON_TIME_DAYS = 365


def batch_profile(batches: DataFrame) -> DataFrame:
    """Per batch: size, distinct rows and keys, null counts and the date range.

    Equal rows are counted first, then keys, then batches. Each level shuffles
    fewer rows, and none is repeated for a second distinct count.
    """
    nullable = ["quantity", "sale_date", "sale_amount", "region"]
    per_row = batches.groupBy(*BATCH_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy("batch_id", "sale_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("copies")).otherwise(0)).alias(f"null_{c}") for c in nullable],
        F.min("sale_date").alias("min_sale_date"),
        F.max("sale_date").alias("max_sale_date"),
    )
    return per_key.groupBy("batch_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("sale_id").alias("distinct_keys"),
        F.sum(F.when(F.col("sale_id").isNull(), F.col("rows")).otherwise(0)).alias("null_key_rows"),
        *[F.sum(f"null_{c}").alias(f"null_{c}") for c in nullable],
        F.min("min_sale_date").alias("min_sale_date"),
        F.max("max_sale_date").alias("max_sale_date"),
    )


def late_sales(batches: DataFrame) -> DataFrame:
    """Per batch: sales on time, late (over a year old), dated in the future, or undated."""
    age = F.datediff(F.to_date("scheduled_at"), F.col("sale_date"))
    return batches.groupBy("batch_id").agg(
        F.count_if((age >= 0) & (age <= ON_TIME_DAYS)).alias("on_time"),
        F.count_if(age > ON_TIME_DAYS).alias("late"),
        F.count_if(age < 0).alias("future"),
        F.count_if(F.col("sale_date").isNull()).alias("no_date"),
        F.max(age).cast("int").alias("max_age_days"),
    )


def region_spellings(batches: DataFrame, fact: DataFrame) -> DataFrame:
    """Every distinct region value over deliveries and facts, with its use.

    Both tables' regions are unioned with a source flag and counted in one
    aggregation, so there is one shuffle and a null region groups naturally.
    """
    regions = batches.select("region", F.lit(True).alias("__batch")).unionByName(
        fact.select("region", F.lit(False).alias("__batch"))
    )
    both = regions.groupBy("region").agg(
        F.count_if(F.col("__batch")).alias("batch_rows"),
        F.count_if(~F.col("__batch")).alias("fact_rows"),
    )
    length = F.char_length("region")
    return both.select(
        "region",
        length.cast("int").alias("char_length"),
        "batch_rows",
        "fact_rows",
        F.coalesce(F.col("region").isin(*CANONICAL_REGIONS), F.lit(False)).alias("canonical"),
        F.coalesce(region_too_long("region"), F.lit(False)).alias("too_long"),
    )


def conflicting_keys(batches: DataFrame) -> DataFrame:
    """Keys delivered in two or more distinct versions within one batch."""
    version = F.struct(*SALE_VALUE_COLUMNS)
    return (
        batches.filter(F.col("sale_id").isNotNull())
        .groupBy("batch_id", "sale_id")
        .agg(F.count_distinct(version).alias("versions"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("versions") >= 2)
    )


def _values_equal(prefix_a: str, prefix_b: str) -> F.Column:
    cond = None
    for c in SALE_VALUE_COLUMNS:
        term = F.col(prefix_a + c).eqNullSafe(F.col(prefix_b + c))
        cond = term if cond is None else cond & term
    return cond


def resent_keys(batches: DataFrame, fact: DataFrame) -> DataFrame:
    """Keys a batch sends again after they were stored or delivered earlier.

    The version compared is each batch's winner. A key in the fact table is
    ``stored`` and compared with the stored row; otherwise a key first seen
    in an earlier batch is ``earlier_batch`` and compared with that batch's
    winner. The per-key window holds one row per batch, so it stays small
    even for a hot key.
    """
    winners = batch_winners(batches.filter(F.col("sale_id").isNotNull()))
    first = Window.partitionBy("sale_id").orderBy("batch_id")
    w = winners.select(
        "batch_id",
        "sale_id",
        *[F.col(c).alias("w_" + c) for c in SALE_VALUE_COLUMNS],
        F.row_number().over(first).alias("__seq"),
        *[F.first(c).over(first).alias("e_" + c) for c in SALE_VALUE_COLUMNS],
    )
    stored = fact.select("sale_id", *[F.col(c).alias("s_" + c) for c in SALE_VALUE_COLUMNS]).withColumn(
        "__stored", F.lit(True)
    )
    j = w.join(stored, "sale_id", "left")
    is_stored = F.col("__stored").isNotNull()
    resent = j.filter(is_stored | (F.col("__seq") > 1))
    return resent.select(
        "batch_id",
        "sale_id",
        F.when(is_stored, F.lit("stored")).otherwise(F.lit("earlier_batch")).alias("source"),
        (~F.when(is_stored, _values_equal("w_", "s_")).otherwise(_values_equal("w_", "e_"))).alias("changed"),
    )


__all__ = [
    "batch_profile",
    "conflicting_keys",
    "late_sales",
    "region_spellings",
    "resent_keys",
]
