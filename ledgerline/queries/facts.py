"""Reports over the fact table. Each takes the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import aggregate as agg
from ledgerline.sources.tables import TableSet


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(tables_dir).read(spark, "fact_sales")


def aggregate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity, exact total amount and mean sale per region and product."""
    return agg.aggregate_sales(_fact(spark, tables_dir))


def summary_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the region-by-product summary adds up to the fact table's totals."""
    return agg.summary_totals_check(_fact(spark, tables_dir))


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, quantity, amount and mean sale per region."""
    return agg.region_totals(_fact(spark, tables_dir))


def distinct_customers_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct buyers per region and product."""
    return agg.distinct_customers_per_group(_fact(spark, tables_dir))


def approx_distinct_customers_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per region and product."""
    return agg.approx_distinct_customers_per_group(_fact(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sale amount per region."""
    return agg.approx_amount_quantiles(_fact(spark, tables_dir))


def top_products_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the largest total amount in each region."""
    return agg.top_products_per_region(_fact(spark, tables_dir), 5)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the largest total amount."""
    return agg.top_customers(_fact(spark, tables_dir), 100)


def sales_by_week_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals per region by the Monday-started week of the sale."""
    return agg.sales_by_week_region(_fact(spark, tables_dir))
