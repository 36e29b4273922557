"""Summaries of the fact table: totals, distinct buyers, quantiles and rankings.

Every summary is a ``groupBy`` with partial aggregation before the shuffle,
so a hot product or region is pre-combined in each map task. Amounts are
summed as exact decimals (see ``amount_sum``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import amount_sum, safe_mean, week_start
from ledgerline.schemas import AMOUNT_DECIMAL

SUMMARY_KEYS = ["region", "product_id"]


def summarize(df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS, rows_as: str | None = None) -> DataFrame:
    """Per group: total quantity, exact total amount and unweighted mean amount.

    Null keys form their own groups; null measures are skipped; a group with
    no values gets nulls. With ``rows_as`` the group's row count is added.
    """
    aggs = [
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        amount_sum("sale_amount").alias("total_amount"),
        F.count("sale_amount").alias("__amounts"),
    ]
    if rows_as:
        aggs.insert(0, F.count(F.lit(1)).alias(rows_as))
    out = df.groupBy(*keys).agg(*aggs)
    out = out.withColumn("average_sale_amount", safe_mean(F.col("total_amount"), F.col("__amounts")))
    cols = list(keys) + ([rows_as] if rows_as else []) + ["total_quantity", "total_amount", "average_sale_amount"]
    return out.select(*cols)


def aggregate_sales(fact: DataFrame) -> DataFrame:
    """The region-by-product summary the history stores."""
    return summarize(fact.select("region", "product_id", "quantity", "sale_amount"))


def region_totals(fact: DataFrame) -> DataFrame:
    """Sales totals per region."""
    return summarize(fact.select("region", "quantity", "sale_amount"), ["region"], rows_as="sale_rows")


def summary_totals_check(fact: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Check that a summary's totals equal the fact table's own totals.

    Without ``summary``, a fresh one is checked. The fact totals come from the
    sales themselves, so a summary that lost or altered a group is found.
    """
    summed = (aggregate_sales(fact) if summary is None else summary).agg(
        F.struct(
            F.count(F.lit(1)).alias("groups"),
            F.sum("total_quantity").cast("bigint").alias("quantity"),
            F.sum(F.col("total_amount").cast("decimal(38,2)")).cast("double").alias("amount"),
        )
    )
    total = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity").cast("bigint").alias("fact_quantity"),
        amount_sum("sale_amount").alias("fact_amount"),
    ).withColumn("summed", summed.scalar())
    total = total.select(
        "fact_rows",
        "fact_quantity",
        "fact_amount",
        F.col("summed.groups").alias("groups"),
        F.col("summed.quantity").alias("summary_quantity"),
        F.col("summed.amount").alias("summary_amount"),
    )
    return total.withColumn(
        "matches",
        F.col("fact_quantity").eqNullSafe(F.col("summary_quantity"))
        & F.col("fact_amount").eqNullSafe(F.col("summary_amount")),
    )


def distinct_customers_per_group(fact: DataFrame) -> DataFrame:
    """Exact distinct buyers and row count per region and product."""
    return fact.groupBy("region", "product_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def approx_distinct_customers_per_group(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per group, exact row count.

    One pass with fixed-size sketches per group and no shuffle of customer
    ids, which is what makes it cheaper than the exact count at scale.
    """
    return fact.groupBy("region", "product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of amounts per region, from a quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``1 / accuracy`` of the group), merged across map tasks.
    """
    q = F.percentile_approx("sale_amount", [0.5, 0.9], accuracy)
    return (
        fact.groupBy("region")
        .agg(F.count("sale_amount").alias("amount_rows"), q.alias("__q"))
        .select(
            "region",
            "amount_rows",
            F.col("__q")[0].alias("median"),
            F.col("__q")[1].alias("p90"),
        )
    )


def top_products_per_region(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the largest total amount in each region."""
    totals = (
        fact.groupBy("region", "product_id")
        .agg(amount_sum("sale_amount").alias("total_amount"))
        .filter(F.col("total_amount").isNotNull())
    )
    w = Window.partitionBy("region").orderBy(F.col("total_amount").desc(), F.col("product_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("region", F.col("rank").cast("int"), "product_id", "total_amount")
    )


def top_customers(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the largest total amount.

    The global top-k is ``orderBy().limit()``, which Spark runs as a per-task
    top-k followed by one merge of k rows per task.
    """
    per_customer = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("sale_rows"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            amount_sum("sale_amount").alias("total_amount"),
        )
        .filter(F.col("total_amount").isNotNull())
    )
    order = [F.col("total_amount").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "sale_rows", "total_quantity", "total_amount")


def hot_products(batches: DataFrame, k: int = 10) -> DataFrame:
    """The k products in the most delivered rows, with their share of all rows."""
    counts = batches.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    order = [F.col("rows").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "rows",
        (F.col("rows") / total).cast("double").alias("share"),
    )


def sales_by_week_region(fact: DataFrame) -> DataFrame:
    """Weekly totals per region, weeks starting on Monday; undated rows left out."""
    dated = fact.filter(F.col("sale_date").isNotNull()).select(
        week_start("sale_date").alias("week_start"), "region", "quantity", "sale_amount"
    )
    return dated.groupBy("week_start", "region").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        amount_sum("sale_amount").alias("total_amount"),
    )


# Exact partial sums per (region, product_id): merging two sets of partials
# and finishing them gives the same summary as aggregating all rows at once.
PARTIAL_COLUMNS = ["region", "product_id", "rows", "quantity_sum", "quantity_n", "amount_sum", "amount_n"]


def partials(sales: DataFrame) -> DataFrame:
    """Per-group row count, quantity sum and count, exact amount sum and count."""
    return sales.groupBy("region", "product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").cast("bigint").alias("quantity_sum"),
        F.count("quantity").alias("quantity_n"),
        F.sum(F.col("sale_amount").cast(AMOUNT_DECIMAL)).cast("decimal(38,2)").alias("amount_sum"),
        F.count("sale_amount").alias("amount_n"),
    )


def merge_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two sets of partials group by group."""
    cols = PARTIAL_COLUMNS
    return a.select(*cols).unionByName(b.select(*cols)).groupBy("region", "product_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("quantity_sum").cast("bigint").alias("quantity_sum"),
        F.sum("quantity_n").cast("bigint").alias("quantity_n"),
        F.sum("amount_sum").cast("decimal(38,2)").alias("amount_sum"),
        F.sum("amount_n").cast("bigint").alias("amount_n"),
    )


def summary_from_partials(p: DataFrame) -> DataFrame:
    """The region-by-product summary that the partials describe."""
    total = F.col("amount_sum").cast("double")
    return p.select(
        "region",
        "product_id",
        F.when(F.col("quantity_n") > 0, F.col("quantity_sum")).alias("total_quantity"),
        F.when(F.col("amount_n") > 0, total).alias("total_amount"),
        safe_mean(total, F.col("amount_n")).alias("average_sale_amount"),
    )
