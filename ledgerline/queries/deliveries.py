"""Reports and cleaning steps over the raw deliveries (``sale_batches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import aggregate as agg
from ledgerline.operators import clean, deliveries, load, validate
from ledgerline.schemas import BATCH_COLUMNS, CLEAN_BATCH_SCHEMA, SALE_COLUMNS
from ledgerline.sources.batches import read_sale_batches as strict_read
from ledgerline.sources.tables import ParquetTable, TableSet, new_workspace

# The week the single-batch steps work on unless told otherwise.
DEFAULT_WEEK = 7


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(tables_dir).read(spark, "sale_batches")


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(tables_dir).read(spark, "fact_sales")


def read_sale_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row under the declared schema; mismatched files fail the read."""
    return strict_read(spark, TableSet(tables_dir).path("sale_batches"))


def enforce_generated_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and sale column, the nulls the generator's schema forbids."""
    return validate.enforce_generated_schema(_batches(spark, tables_dir))


def format_sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with sale_date as yyyy-MM-dd text, in place."""
    return clean.format_sale_date(_batches(spark, tables_dir).select(*BATCH_COLUMNS))


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch cleaned to one winner per sale_id, written to a fresh clean output."""
    out = ParquetTable(spark, new_workspace(spark, "clean").path("sales_clean"), CLEAN_BATCH_SCHEMA)
    out.overwrite(clean.clean_sales(_batches(spark, tables_dir)))
    return out.read()


def conform_sales(spark: SparkSession, tables_dir: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """One week's cleaned rows back in fact-table types, the date parsed strictly."""
    cleaned = clean.clean_sales(clean.batch_of(_batches(spark, tables_dir), week))
    return clean.conform_sales(cleaned)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, raw rows breaking the key and region-length rules."""
    return validate.check_constraints(_batches(spark, tables_dir))


def new_rows(spark: SparkSession, tables_dir: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """One week's winners whose sale_id the fact table lacks."""
    delivered = clean.batch_of(_batches(spark, tables_dir), week)
    winners = clean.batch_winners(delivered).select(*SALE_COLUMNS)
    return load.new_rows(winners, _fact(spark, tables_dir), delivered)


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sale_id over all deliveries, the first batch's winner."""
    return clean.dedupe_by_key(_batches(spark, tables_dir).select(*BATCH_COLUMNS))


def summary_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region-by-product summary of the deduplicated deliveries, without loading."""
    return agg.aggregate_sales(clean.dedupe_by_key(_batches(spark, tables_dir).select(*BATCH_COLUMNS)))


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the quarantine load rejects, with the reason."""
    return validate.quarantined_rows(_batches(spark, tables_dir).select(*BATCH_COLUMNS))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and keys the quarantine load rejects, per batch and reason."""
    return validate.quarantine_summary(_batches(spark, tables_dir).select(*BATCH_COLUMNS))


def conflicting_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered in more than one version within a batch."""
    return deliveries.conflicting_keys(_batches(spark, tables_dir))


def resent_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys sent again after being stored or delivered, and whether they changed."""
    return deliveries.resent_keys(_batches(spark, tables_dir), _fact(spark, tables_dir))


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, repeats, keys and nulls of every batch."""
    return deliveries.batch_profile(_batches(spark, tables_dir).select(*BATCH_COLUMNS))


def late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, sales delivered over a year late, dated in the future, or undated."""
    return deliveries.late_sales(_batches(spark, tables_dir))


def region_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region spelling in deliveries and facts, with length and use."""
    return deliveries.region_spellings(_batches(spark, tables_dir), _fact(spark, tables_dir))


def hot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products in the most delivered rows, with their share."""
    return agg.hot_products(_batches(spark, tables_dir), 10)
