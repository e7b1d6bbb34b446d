"""Builders for small test inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

BRONZE_SCHEMA = (
    "transaction_id string, store_id string, product_id string, customer_id string, quantity int, "
    "unit_price double, transaction_date timestamp, region string, landed_at timestamp"
)
RAW_ORDERS_SCHEMA = (
    "order_id string, customer_id string, order_date string, product_id string, quantity string, "
    "unit_price string, landed_file string"
)
SALES_SCHEMA = (
    "transaction_id string, line_no int, customer_id string, sale_date date, store_id string, "
    "product_id string, quantity int, unit_price decimal(10,2), gross_profit decimal(18,2)"
)
EVENT_SCHEMA = (
    "event_id string, transaction_id string, store_id string, region string, product_id string, "
    "product_name string, quantity int, unit_price decimal(18,2), amount decimal(18,2), currency string, "
    "payment_method string, cashier_id string, event_timestamp timestamp, ingestion_time timestamp"
)


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts)


def write_tables(spark: SparkSession, folder: str, frames: dict[str, DataFrame]) -> str:
    """Store each frame as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def bronze_row(tid, qty=1, price=5.0, date=None, store="S1", product="P1", customer="C1", region="NORTH", landed=None):
    date = date or ts(2024, 1, 1)
    return (tid, store, product, customer, qty, price, date, region, landed or date)
