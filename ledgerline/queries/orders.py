"""The sales summary and load on sales derived from the shared order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregate import aggregate_sales
from ledgerline.operators.clean import keep_first
from ledgerline.operators.load import new_rows
from ledgerline.functions.columns import winner_order
from ledgerline.schemas import SALE_SCHEMA
from ledgerline.sources.orders import sales_from_orders
from ledgerline.sources.tables import ParquetTable, new_workspace


def order_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line sales, one per sale_id by the winner rule."""
    return keep_first(sales_from_orders(spark, tables_dir), ["sale_id"], winner_order())


def summary_from_orders_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity, exact amount and mean sale per region and product of order lines."""
    return aggregate_sales(order_sales(spark, tables_dir))


def load_test_on_orders_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-if-absent on order-line sales: a stored subset and an incoming subset.

    The stored table holds the sales whose sale_id is not a multiple of 3; the
    incoming batch is the sales with an even sale_id. The incoming keys the
    stored table lacks are appended to it, and the counts are read back.
    """
    ws = new_workspace(spark, "orders-load")
    sales = ParquetTable(spark, ws.path("order_sales"), SALE_SCHEMA)
    sales.overwrite(order_sales(spark, tables_dir))
    fact = ParquetTable(spark, ws.path("fact_sales"), SALE_SCHEMA)
    fact.overwrite(sales.read().filter(F.col("sale_id") % 3 != 0))
    incoming = sales.read().filter(F.col("sale_id") % 2 == 0)
    stored_rows = fact.count()
    staging = ParquetTable(spark, ws.path("staging"), SALE_SCHEMA)
    staging.overwrite(new_rows(incoming, fact.read()))
    fact.append(staging.read())
    fact_rows = fact.count()
    row = (stored_rows, incoming.count(), fact_rows - stored_rows, fact_rows)
    return spark.createDataFrame([row], "stored_rows bigint, incoming_rows bigint, inserted_rows bigint, "
                                        "fact_rows bigint")
