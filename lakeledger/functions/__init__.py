"""Column expressions shared by the operators."""

from lakeledger.functions.expressions import (
    NULL_KEY_PART,
    OPEN_END,
    clock_text,
    kpi_status,
    ratio,
    surrogate_key,
    ts_literal,
    year_month,
)
from lakeledger.functions.parsing import (
    enforce_schema,
    is_decimal_text,
    is_int_text,
    is_order_timestamp_text,
    parse_decimal_text,
    parse_int_text,
    parse_order_timestamp,
)

__all__ = [
    "NULL_KEY_PART",
    "OPEN_END",
    "clock_text",
    "enforce_schema",
    "is_decimal_text",
    "is_int_text",
    "is_order_timestamp_text",
    "kpi_status",
    "parse_decimal_text",
    "parse_int_text",
    "parse_order_timestamp",
    "ratio",
    "surrogate_key",
    "ts_literal",
    "year_month",
]
