"""Load specifications for the customer and product extracts.

They reuse the validated incremental load of ``loads``: the same reject log,
insert-only merge, watermark and run log, with their own keys and rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import ts_literal
from lakeledger.operators.dedup import ASC, DESC
from lakeledger.operators.loads import EntitySpec

MAX_ID_LENGTH = 50


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "")


def _too_long(c: str) -> Column:
    return F.coalesce(F.length(F.col(c)) > MAX_ID_LENGTH, F.lit(False))


def _bad_email(df: DataFrame) -> Column:
    # A missing email is allowed (customers may withdraw it); a present one needs one '@'.
    return F.coalesce(~F.trim(F.col("email")).rlike(r"^[^@\s]+@[^@\s]+$"), F.lit(False))


CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone",
    "segment", "country", "city", "extracted_at", "etl_loaded_at",
]


def _cleanse_customers(valid: DataFrame, now: dt.datetime) -> DataFrame:
    return valid.withColumn("etl_loaded_at", ts_literal(now))


CUSTOMERS = EntitySpec(
    name="customers",
    source="customers",
    keys=["customer_id"],
    required=["customer_id", "email", "segment", "country", "extracted_at"],
    rules={
        "missing_id": lambda df: _blank("customer_id"),
        "long_id": lambda df: _too_long("customer_id"),
        "missing_time": lambda df: F.col("extracted_at").isNull(),
        "bad_email": _bad_email,
    },
    cleanse=_cleanse_customers,
    columns=CUSTOMER_COLUMNS,
    winner=[("extracted_at", DESC), ("phone", ASC), ("email", ASC), ("segment", ASC)],
    time_column="extracted_at",
    default_mark=dt.datetime(2000, 1, 1),
    pipeline_name="pipeline_customers_etl",
)

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "list_price", "etl_loaded_at"]


def _cleanse_products(valid: DataFrame, now: dt.datetime) -> DataFrame:
    return valid.withColumn("etl_loaded_at", ts_literal(now))


PRODUCTS = EntitySpec(
    name="products",
    source="products",
    keys=["product_id"],
    required=["product_id", "product_name", "list_price"],
    rules={
        "missing_id": lambda df: _blank("product_id"),
        "long_id": lambda df: _too_long("product_id"),
        "missing_name": lambda df: _blank("product_name"),
        "bad_price": lambda df: F.coalesce(F.col("list_price") < 0, F.lit(True)),
    },
    cleanse=_cleanse_products,
    columns=PRODUCT_COLUMNS,
    winner=[("product_name", ASC), ("list_price", ASC)],
    time_column=None,
    pipeline_name="pipeline_products_etl",
)
