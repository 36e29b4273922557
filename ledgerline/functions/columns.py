"""Column expressions used across the job.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import (
    AMOUNT_DECIMAL,
    MAX_REGION_LENGTH,
    SUMMARY_COLUMNS,
    SUMMARY_MEASURES,
)

# The tie-break that picks one version of a sale: earliest date, then the
# smallest ids, quantity and amount, then the region by code points.
WINNER_COLUMNS = ["sale_date", "customer_id", "product_id", "quantity", "sale_amount", "region"]


def winner_order(batch_first: bool = False) -> list[Column]:
    """Sort order whose first row is the version of a sale to keep.

    Nulls sort last in every column. Spark compares strings by their UTF-8
    bytes, which is code-point order. With ``batch_first`` the smallest
    ``batch_id`` wins before anything else.
    """
    names = (["batch_id"] if batch_first else []) + WINNER_COLUMNS
    return [F.col(c).asc_nulls_last() for c in names]


def amount_sum(col: str | Column = "sale_amount") -> Column:
    """Exact sum of money amounts, returned as a double.

    Summing doubles depends on row order; summing two-decimal amounts as
    decimals does not, so every engine and partitioning gives the same bits.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(AMOUNT_DECIMAL)).cast("double")


def safe_mean(total: Column, count: Column) -> Column:
    """``total / count``, null when there is nothing to divide."""
    return F.when(count > 0, total / count)


def region_too_long(col: str | Column = "region") -> Column:
    """True when the region exceeds the fact table's VARCHAR(20), in code points."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c) > MAX_REGION_LENGTH


def truncate_to_second(col: str | Column) -> Column:
    """Drop the fraction of a second from a ``timestamp_ntz``, never rounding up.

    Works on the wall-clock value, so it does not depend on the session time
    zone (``date_trunc`` would route through a zoned timestamp).
    """
    c = F.col(col) if isinstance(col, str) else col
    fraction = F.date_part(F.lit("SECOND"), c) - F.second(c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def ntz_literal(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the given wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it (a naive ``datetime`` passed to ``lit`` would be read as
    local time and then converted).
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def week_start(col: str | Column) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday gives 0 days back.
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def null_safe_equal(left: DataFrame | None, right: DataFrame | None, columns: Iterable[str],
                    left_prefix: str = "", right_prefix: str = "") -> Column:
    """AND of ``<=>`` over columns, optionally between two aliased frames."""
    cond = None
    for c in columns:
        lc = left[c] if left is not None else F.col(left_prefix + c)
        rc = right[c] if right is not None else F.col(right_prefix + c)
        term = lc.eqNullSafe(rc)
        cond = term if cond is None else cond & term
    return cond


def to_warehouse_form(history: DataFrame) -> DataFrame:
    """History rows in the warehouse's non-null, whole-second form.

    A null region becomes '', a null measure becomes 0 and the stamp loses its
    fraction of a second. Other values pass through unchanged.
    """
    zero = {"total_quantity": F.lit(0).cast("bigint"), "total_amount": F.lit(0.0),
            "average_sale_amount": F.lit(0.0)}
    cols = {
        "region": F.coalesce(F.col("region"), F.lit("")),
        "product_id": F.col("product_id"),
        **{m: F.coalesce(F.col(m), zero[m]) for m in SUMMARY_MEASURES},
        "aggregation_date": truncate_to_second("aggregation_date"),
    }
    return history.select(*[cols[c].alias(c) for c in SUMMARY_COLUMNS])
