"""Gold marts aggregated from silver.

Silver holds one row per transaction id, so per-group transaction counts are
plain row counts; only customer and store counts need a distinct aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import ts_literal


def daily_sales(silver: DataFrame, now: dt.datetime) -> DataFrame:
    """Per day, store and region: revenue, units, transactions, customers, mean price."""
    return silver.groupBy("txn_date", "store_id", "region").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.count("transaction_id").alias("transaction_count"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.avg("unit_price").alias("avg_unit_price"),
        ts_literal(now).alias("gold_loaded_at"),
    )


def product_performance(silver: DataFrame, now: dt.datetime) -> DataFrame:
    """Per product and month: revenue, units, stores selling, mean price."""
    return silver.groupBy("product_id", "txn_year", "txn_month").agg(
        F.sum("total_amount").alias("monthly_revenue"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.countDistinct("store_id").alias("stores_selling"),
        F.avg("unit_price").alias("avg_price"),
        ts_literal(now).alias("gold_loaded_at"),
    )


def recency_frequency_monetary(silver: DataFrame) -> DataFrame:
    """Per customer (NULL customers form one group): days since the customer's
    last purchase, measured from the latest date in silver, purchase count and
    spend. The latest date is a scalar subquery over the per-customer result."""
    per_customer = silver.groupBy("customer_id").agg(
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary_value"),
    )
    latest = per_customer.select(F.max("last_date")).scalar()
    return per_customer.select(
        "customer_id",
        F.datediff(latest, F.col("last_date")).alias("recency_days"),
        "frequency",
        "monetary_value",
    )


def daily_customers_estimate(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per dated day: exact row count and a HyperLogLog++ estimate of distinct
    non-null customers with relative standard deviation ``rsd``."""
    return (
        silver.where(F.col("txn_date").isNotNull())
        .groupBy("txn_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
    )
