"""Data-quality checks over the landed tables.

Each check returns the failures it finds (never raises), so a scheduler can
store the result and alert on it: duplicate keys, missing required values,
orphan foreign keys, rule violations and unaccepted codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.checks import duplicate_values, expression_failures, unaccepted_values
from lakeledger.plans.common import start, table

# Columns whose values should identify a row.
KEY_COLUMNS = [
    ("raw_orders", "order_id"),
    ("bronze_txn", "transaction_id"),
    ("pos_events", "event_id"),
    ("fin_transactions", "transaction_id"),
]

# Columns that must always be filled.
REQUIRED_COLUMNS = {
    "pos_events": [
        "event_id", "transaction_id", "store_id", "region", "product_id",
        "quantity", "unit_price", "amount", "currency", "event_timestamp",
    ],
    "bronze_txn": ["transaction_id", "quantity", "unit_price"],
    "fin_transactions": ["amount", "exchange_rate"],
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("bronze_txn", "store_id", "store_directory", "store_id"),
    ("pos_events", "store_id", "store_directory", "store_id"),
    ("sales_fact", "store_id", "store_directory", "store_id"),
    ("access_grants", "store_id", "store_directory", "store_id"),
    ("sales_budget", "store_id", "store_directory", "store_id"),
    ("bronze_txn", "product_id", "product_catalog", "product_id"),
    ("pos_events", "product_id", "product_catalog", "product_id"),
    ("sales_fact", "product_id", "product_catalog", "product_id"),
    ("fin_transactions", "customer_id", "customer_snapshots", "customer_id"),
]

# Accepted code lists.
ACCEPTED_VALUES = [
    ("account_snapshots", "account_type", ["CHECKING", "SAVINGS", "CREDIT", "LOAN"]),
    ("pos_events", "currency", ["GBP", "EUR", "USD"]),
    ("pos_events", "payment_method", ["cash", "card", "digital_wallet"]),
    ("fin_transactions", "currency_code", ["USD", "GBP", "EUR"]),
    ("access_grants", "role", ["RegionalManager", "StoreManager", "Executive"]),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row, per checked table and column."""
    start(spark)
    return _union(
        [
            duplicate_values(table(spark, tables_dir, t), c).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"), "occurrences",
            )
            for t, c in KEY_COLUMNS
        ]
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of required columns (zero counts included), one pass per table."""
    start(spark)
    parts = []
    for t, cols in REQUIRED_COLUMNS.items():
        counts = table(spark, tables_dir, t).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(t).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.col(c).cast("long").alias("failures"),
                            )
                            for c in cols
                        ]
                    )
                )
            )
        )
    return _union(parts).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key values matching no parent row, with how many child rows hold them.

    Each child table is scanned once for all its key columns, and its values
    are reduced to distinct (column, value) counts before the anti-join with
    the union of parent keys, so large children never meet the parents row by
    row and no table is read twice.
    """
    start(spark)
    parents = _union(
        [
            table(spark, tables_dir, parent).select(
                F.lit(f"{parent}.{field}").alias("parent"), F.col(field).cast("string").alias("value")
            ).where(F.col("value").isNotNull()).distinct()
            for parent, field in dict.fromkeys((p, f) for _, _, p, f in FOREIGN_KEYS)
        ]
    )
    children = []
    for child in dict.fromkeys(c for c, _, _, _ in FOREIGN_KEYS):
        pairs = [(col, f"{p}.{f}") for c, col, p, f in FOREIGN_KEYS if c == child]
        values = table(spark, tables_dir, child).select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f"{child}.{col}").alias("child"),
                            F.lit(parent).alias("parent"),
                            F.col(col).cast("string").alias("value"),
                        )
                        for col, parent in pairs
                    ]
                )
            ).alias("k")
        ).select("k.*")
        children.append(values.where(F.col("value").isNotNull()).groupBy("child", "parent", "value").count())
    orphans = _union(children).join(parents, ["parent", "value"], "left_anti")
    return orphans.select("child", "value", F.col("count").cast("long").alias("occurrences"))


def check_amount_nonnegative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finance transactions breaking ``amount >= 0`` (NULL amounts pass)."""
    fin = table(start(spark), tables_dir, "fin_transactions")
    return expression_failures(fin, F.col("amount") >= 0)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside their accepted code lists (exact match; NULL passes)."""
    start(spark)
    return _union(
        [
            unaccepted_values(table(spark, tables_dir, t), c, values).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"), "occurrences",
            )
            for t, c, values in ACCEPTED_VALUES
        ]
    )


__all__ = [
    "check_accepted_values",
    "check_amount_nonnegative",
    "check_not_null",
    "check_relationships",
    "check_unique_keys",
]
