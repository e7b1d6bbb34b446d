"""Bronze quality checks and the bronze-to-silver transform.

A bronze row is usable when it has a transaction id and a positive quantity
and price. Silver keeps the latest usable row per transaction, standardises
region and store codes and adds the amount and calendar parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeledger.functions import ts_literal
from lakeledger.operators.dedup import ASC, DESC, first_per_key

BRONZE_COLUMNS = [
    "transaction_id",
    "store_id",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
    "transaction_date",
    "region",
    "landed_at",
]

SILVER_COLUMNS = [
    "transaction_id",
    "store_id",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
    "transaction_date",
    "region",
    "total_amount",
    "txn_year",
    "txn_month",
    "txn_date",
    "silver_loaded_at",
]

SILVER_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("transaction_date", TimestampType()),
        StructField("region", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("txn_year", IntegerType()),
        StructField("txn_month", IntegerType()),
        StructField("txn_date", DateType()),
        StructField("silver_loaded_at", TimestampType()),
    ]
)

# Order that picks the surviving bronze row of a transaction: latest business
# date, then latest landing, larger quantity and price, then smallest codes.
LATEST_ROW_ORDER = [
    ("transaction_date", DESC),
    ("landed_at", DESC),
    ("quantity", DESC),
    ("unit_price", DESC),
    ("store_id", ASC),
    ("product_id", ASC),
    ("customer_id", ASC),
    ("region", ASC),
]


def has_required(df_cols=("transaction_id", "quantity", "unit_price")) -> Column:
    return F.col(df_cols[0]).isNotNull() & F.col(df_cols[1]).isNotNull() & F.col(df_cols[2]).isNotNull()


def is_usable() -> Column:
    """Non-null id, quantity and price, with quantity and price above 0."""
    return F.coalesce(
        has_required() & (F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False)
    )


def quality_report(bronze: DataFrame) -> DataFrame:
    """One row of counts over all bronze rows, repeats included.

    ``negative_rows`` counts quantity or price at or below 0 (NULL does not
    fail that test); a row can be both a null row and a negative row, so
    ``valid_rows`` is counted, not derived.
    """
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~has_required()).alias("null_rows"),
        F.count_if(F.coalesce((F.col("quantity") <= 0) | (F.col("unit_price") <= 0), F.lit(False))).alias(
            "negative_rows"
        ),
        F.count_if(is_usable()).alias("valid_rows"),
    )


def quality_filter(bronze: DataFrame) -> DataFrame:
    """Usable bronze rows, unchanged; repeats stay repeated."""
    return bronze.where(is_usable())


def dedup_latest(rows: DataFrame, keys=("transaction_id",), order=LATEST_ROW_ORDER) -> DataFrame:
    """One row per transaction: the latest by transaction date (NULL dates last)."""
    return first_per_key(rows, list(keys), order)


def money_product(quantity: Column, price: Column) -> Column:
    """``quantity * price`` rounded half away from zero to cents, as a double.

    The price is taken at its shortest decimal reading, so a price with cents
    gives the exact decimal product rather than a binary floating-point one.
    """
    exact = quantity.cast("decimal(12,0)") * price.cast("decimal(20,8)")
    return F.round(exact, 2).cast("double")


def transform_silver(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Silver columns from deduplicated bronze rows; ``landed_at`` is dropped."""
    return rows.select(
        "transaction_id",
        F.trim(F.col("store_id")).alias("store_id"),
        "product_id",
        "customer_id",
        "quantity",
        "unit_price",
        "transaction_date",
        F.upper(F.trim(F.col("region"))).alias("region"),
        money_product(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
        F.year("transaction_date").alias("txn_year"),
        F.month("transaction_date").alias("txn_month"),
        F.to_date("transaction_date").alias("txn_date"),
        ts_literal(now).alias("silver_loaded_at"),
    )


def bronze_to_silver(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Quality filter, keep the latest row per transaction, transform."""
    return transform_silver(dedup_latest(quality_filter(bronze)), now)
