"""Validated incremental loading of raw order files.

Raw order lines arrive as text. A line is valid when it has its three ids
(non-empty, at most 50 characters), a real order date, a positive whole
quantity and a positive price with at most two decimals. Valid lines newer
than the orders watermark are loaded insert-only, one row per order id;
invalid lines go to the error log with their original text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import (
    is_decimal_text,
    parse_decimal_text,
    parse_int_text,
    parse_order_timestamp,
    ts_literal,
    year_month,
)
from lakeledger.operators.dedup import ASC
from lakeledger.operators.loads import EntitySpec, tag_failures

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price"]
ID_COLUMNS = ["order_id", "customer_id", "product_id"]
MAX_ID_LENGTH = 50

CLEANSED_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
    "total_amount",
    "year_month",
    "etl_loaded_at",
]

# Which copy of an order wins inside one load: the earliest order date, then
# the first landed file, the smaller quantity and the smaller price.
ORDER_WINNER = [
    ("order_date", ASC),
    ("landed_file", ASC),
    ("quantity", ASC),
    ("unit_price", ASC),
    ("customer_id", ASC),
    ("product_id", ASC),
]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Header names trimmed and lower-cased; two names that collide raise."""
    names = [c.strip().lower() for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after normalising: {', '.join(dupes)}")
    return df.toDF(*names)


def missing_columns(columns: Iterable[str], required: Sequence[str] = ORDER_COLUMNS) -> list[str]:
    present = {c.strip().lower() for c in columns}
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` naming every required column the frame lacks."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def conform_orders(raw: DataFrame) -> DataFrame:
    """Raw order text converted to the declared types by column name.

    Text that does not convert becomes NULL; no row is dropped. Columns not
    converted stay text.
    """
    typed = {
        "order_date": parse_order_timestamp("order_date").alias("order_date"),
        "quantity": parse_int_text("quantity").alias("quantity"),
        "unit_price": parse_decimal_text("unit_price", 10, 2).alias("unit_price"),
    }
    return raw.select(*[typed.get(c, F.col(c)) for c in raw.columns])


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _missing_id(df: DataFrame) -> Column:
    return F.greatest(*[_blank(c) for c in ID_COLUMNS])


def _long_id(df: DataFrame) -> Column:
    return F.coalesce(
        F.greatest(*[F.length(F.col(c)) > MAX_ID_LENGTH for c in ID_COLUMNS]), F.lit(False)
    )


def _bad_date(df: DataFrame) -> Column:
    return parse_order_timestamp("order_date", fractions=True).isNull()


def _bad_quantity(df: DataFrame) -> Column:
    return ~F.coalesce(F.trim("quantity").rlike("^[0-9]*[1-9][0-9]*$"), F.lit(False))


def _bad_price(df: DataFrame) -> Column:
    price = F.trim(F.col("unit_price")).try_cast("decimal(38,2)")
    return ~is_decimal_text("unit_price", 2) | F.coalesce(~(price > 0), F.lit(True))


# Validation rules, in the order they are reported; each is true when a row fails.
ORDER_RULES = {
    "missing_id": _missing_id,
    "long_id": _long_id,
    "bad_date": _bad_date,
    "bad_quantity": _bad_quantity,
    "bad_price": _bad_price,
}


def cleanse_orders(valid: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed cleansed-order columns for valid raw rows (all columns still present).

    Unlike the declared form of the column, a valid order date may have a fraction of a
    second, which is kept. A quantity beyond the range of its type becomes null.
    """
    typed = conform_orders(valid.withColumn("_moment", parse_order_timestamp("order_date", fractions=True)))
    typed = typed.withColumn("order_date", F.col("_moment")).drop("_moment")
    return typed.select(
        "*",
        (F.col("quantity") * F.col("unit_price")).try_cast("decimal(12,2)").alias("total_amount"),
        year_month("order_date").alias("year_month"),
        ts_literal(now).alias("etl_loaded_at"),
    )


ORDERS = EntitySpec(
    name="orders",
    source="orders",
    keys=["order_id"],
    required=ORDER_COLUMNS,
    rules=ORDER_RULES,
    cleanse=lambda valid, now: cleanse_orders(valid, now),
    columns=CLEANSED_COLUMNS,
    winner=ORDER_WINNER,
    time_column="order_date",
    default_mark=dt.datetime(2000, 1, 1),
    pipeline_name="pipeline_orders_etl",
    file_column="landed_file",
)


def prepare_raw_orders(raw: DataFrame) -> DataFrame:
    """Header names normalised, then the six order columns required."""
    return require_columns(normalize_columns(raw))


def validate_orders(raw: DataFrame) -> DataFrame:
    """Every raw row, unchanged, with ``is_valid`` and ``failed_rules``."""
    return tag_failures(ORDERS, raw)
