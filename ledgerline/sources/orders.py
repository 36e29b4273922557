"""Sales derived from the shared order tables, each order line taken as a sale.

The line's order key and line number give a unique sale_id
(``l_orderkey * 8 + l_linenumber``; line numbers run below 8); the buyer, date
and region come from the order, the customer, the nation and the region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import SALE_COLUMNS
from ledgerline.sources.tables import TableSet


def sales_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sale per order line that joins through to a region (inner joins).

    Only the needed columns are read. The two big tables join on the order
    key with a shuffle; nation and region are tiny and Spark broadcasts them
    under its size threshold.
    """
    t = TableSet(tables_dir)
    line = t.read(spark, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity",
                                            "l_extendedprice")
    orders = t.read(spark, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    customer = t.read(spark, "customer").select("c_custkey", "c_nationkey")
    nation = t.read(spark, "nation").select("n_nationkey", "n_regionkey")
    region = t.read(spark, "region").select("r_regionkey", "r_name")
    joined = (
        line.join(orders, line["l_orderkey"] == orders["o_orderkey"])
        .join(customer, F.col("o_custkey") == customer["c_custkey"])
        .join(nation, F.col("c_nationkey") == nation["n_nationkey"])
        .join(region, F.col("n_regionkey") == region["r_regionkey"])
    )
    return joined.select(
        (F.col("l_orderkey") * 8 + F.col("l_linenumber")).cast("bigint").alias("sale_id"),
        F.col("o_custkey").cast("int").alias("customer_id"),
        F.col("l_partkey").cast("int").alias("product_id"),
        F.col("l_quantity").cast("int").alias("quantity"),
        F.col("o_orderdate").cast("date").alias("sale_date"),
        F.col("l_extendedprice").cast("double").alias("sale_amount"),
        F.col("r_name").cast("string").alias("region"),
    ).select(*SALE_COLUMNS)
