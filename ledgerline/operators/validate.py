"""Rule checks: the fact table's key and length rules, generator nulls, publishability.

Each check is a single aggregation or a narrow projection; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import region_too_long
from ledgerline.operators.clean import batch_winners
from ledgerline.schemas import SALE_COLUMNS, SUMMARY_COLUMNS

KEY_RULES = ["null_key", "repeated_key", "region_too_long"]


def check_constraints(batches: DataFrame) -> DataFrame:
    """Per batch and rule, the raw rows that break the fact table's rules.

    Two aggregation levels: rows per (batch, key) first, then per batch.
    ``repeated_key`` is the rows beyond the first of each non-null key. Each
    level pre-aggregates before its shuffle, and no row is duplicated the way
    a distinct count beside plain counts would.
    """
    per_key = batches.groupBy("batch_id", "sale_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(region_too_long("region")).alias("long_rows"),
    )
    keyed = F.col("sale_id").isNotNull()
    per_batch = per_key.groupBy("batch_id").agg(
        F.sum(F.when(~keyed, F.col("rows")).otherwise(0)).alias("null_key"),
        F.sum(F.when(keyed, F.col("rows") - 1).otherwise(0)).alias("repeated_key"),
        F.sum("long_rows").alias("region_too_long"),
    )
    return per_batch.unpivot(["batch_id"], KEY_RULES, "rule", "violations").select(
        "batch_id", "rule", F.col("violations").cast("bigint")
    )


def enforce_generated_schema(batches: DataFrame) -> DataFrame:
    """Per batch and sale column, the rows where the generator's required field is null."""
    per_batch = batches.groupBy("batch_id").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in SALE_COLUMNS]
    )
    return per_batch.unpivot(["batch_id"], SALE_COLUMNS, "column_name", "null_rows").select(
        "batch_id", "column_name", F.col("null_rows").cast("bigint")
    )


# The warehouse rejects a null in these summary columns; the rule each breaks.
PUBLISH_RULES = [
    ("region", "null_region"),
    ("total_quantity", "null_total_quantity"),
    ("total_amount", "null_total_amount"),
    ("average_sale_amount", "null_average_sale_amount"),
]


def validate_publishable(history: DataFrame) -> DataFrame:
    """One row per history row and null column the warehouse cannot store."""
    broken = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(rule)) for c, rule in PUBLISH_RULES]),
        lambda r: r.isNotNull(),
    )
    return history.select(*SUMMARY_COLUMNS, F.explode(broken).alias("rule"))


def quarantined_rows(batches: DataFrame) -> DataFrame:
    """Rows the quarantine load rejects, with the reason, batch by batch.

    Every null-key row is rejected as ``null_key``; of the other rows only each
    key's winner is judged, and rejected as ``region_too_long`` if it breaks
    the length rule.
    """
    null_keys = batches.filter(F.col("sale_id").isNull()).withColumn("reason", F.lit("null_key"))
    winners = batch_winners(batches.filter(F.col("sale_id").isNotNull()))
    too_long = winners.filter(region_too_long("region")).withColumn("reason", F.lit("region_too_long"))
    return null_keys.unionByName(too_long)


def quarantine_summary(batches: DataFrame) -> DataFrame:
    """Per batch and reason: rows the quarantine load rejects, and their distinct keys."""
    return quarantined_rows(batches).groupBy("batch_id", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sale_id").alias("keys"),
    )
