"""Declared schemas and fixed values of the sales tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns of a sale, in fact-table order.
SALE_COLUMNS = [
    "sale_id",
    "customer_id",
    "product_id",
    "quantity",
    "sale_date",
    "sale_amount",
    "region",
]

# The six value columns of a sale (everything but the key).
SALE_VALUE_COLUMNS = SALE_COLUMNS[1:]

# A delivered batch adds the week and the week's run slot.
BATCH_COLUMNS = SALE_COLUMNS + ["batch_id", "scheduled_at"]

# The six columns shared by the summary history and the warehouse.
SUMMARY_COLUMNS = [
    "region",
    "product_id",
    "total_quantity",
    "total_amount",
    "average_sale_amount",
    "aggregation_date",
]

# Summary measures: the columns the warehouse stores as 0 when they are null.
SUMMARY_MEASURES = ["total_quantity", "total_amount", "average_sale_amount"]

# Region spellings the generator produces; anything else is a variant.
CANONICAL_REGIONS = ["North", "South", "East", "West"]

# The fact table's region column is VARCHAR(20): at most 20 code points.
MAX_REGION_LENGTH = 20

# Stages of a weekly run, in the order they run.
STAGES = ["create", "generate", "clean", "load", "aggregate", "publish"]

# Text format of a cleaned sale date.
SALE_DATE_FORMAT = "yyyy-MM-dd"

# Amounts are summed exactly as decimals with this precision and scale.
AMOUNT_DECIMAL = "decimal(18,2)"

SALE_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_amount", T.DoubleType()),
        T.StructField("region", T.StringType()),
    ]
)

# The generator's record: every field required.
GENERATED_SALE_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, nullable=False) for f in SALE_SCHEMA.fields]
)

BATCH_SCHEMA = T.StructType(
    SALE_SCHEMA.fields
    + [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("scheduled_at", T.TimestampNTZType()),
    ]
)

CLEAN_BATCH_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "sale_date" else f.dataType)
        for f in SALE_SCHEMA.fields
    ]
    + [T.StructField("batch_id", T.IntegerType())]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("average_sale_amount", T.DoubleType()),
        T.StructField("aggregation_date", T.TimestampNTZType()),
    ]
)

RUN_TASK_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("logical_date", T.TimestampNTZType()),
        T.StructField("stage", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(BATCH_SCHEMA.fields + [T.StructField("reason", T.StringType())])

# Table name -> declared schema, for the tables a weekly run writes.
TARGET_SCHEMAS = {
    "fact_sales": SALE_SCHEMA,
    "summary_history": SUMMARY_SCHEMA,
    "warehouse_summary": SUMMARY_SCHEMA,
}

# Exact running sums per summary group, stamped with the run they describe.
SUMMARY_PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("quantity_sum", T.LongType()),
        T.StructField("quantity_n", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(38, 2)),
        T.StructField("amount_n", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
    ]
)
