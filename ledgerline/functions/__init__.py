"""Column expressions shared by the operators. All are built-in Spark functions."""

from ledgerline.functions.columns import (
    amount_sum,
    ntz_literal,
    null_safe_equal,
    region_too_long,
    safe_mean,
    to_warehouse_form,
    truncate_to_second,
    week_start,
    winner_order,
)

__all__ = [
    "amount_sum",
    "ntz_literal",
    "null_safe_equal",
    "region_too_long",
    "safe_mean",
    "to_warehouse_form",
    "truncate_to_second",
    "week_start",
    "winner_order",
]
