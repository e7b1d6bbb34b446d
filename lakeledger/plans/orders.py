"""Order file jobs: header checks, type conformance, validation, the reject
log, the incremental load and its bookkeeping, replays and layout.

Raw order lines (``raw_orders``) carry every field as text, exactly as landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions import parse_decimal_text, parse_int_text, parse_order_timestamp
from lakeledger.operators.checks import constraint_report
from lakeledger.operators.entities import CUSTOMERS, PRODUCTS
from lakeledger.operators.incremental import control_marks, quarantine_rows
from lakeledger.operators.loads import LoadPaths, load_once, replay_files, replay_rejects
from lakeledger.operators.orders import (
    CLEANSED_COLUMNS,
    ORDER_COLUMNS,
    ORDERS,
    conform_orders,
    missing_columns,
    normalize_columns,
    prepare_raw_orders,
    validate_orders,
)
from lakeledger.plans.common import DEFAULT_NOW, start, table, workspace
from lakeledger.sources import insert_new_rows, read_csv_text, sorted_layout

CLEANSED_SCHEMA = (
    "order_id string, customer_id string, order_date timestamp, product_id string, quantity int, "
    "unit_price decimal(10,2), total_amount decimal(12,2), year_month string, etl_loaded_at timestamp"
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(start(spark), tables_dir, "raw_orders")


def order_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each required order column, whether the file's header provides it
    once names are trimmed and lower-cased."""
    missing = set(missing_columns(_raw(spark, tables_dir).columns))
    return spark.createDataFrame(
        [(c, c not in missing) for c in ORDER_COLUMNS], "column_name string, present boolean"
    )


def order_schema_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders with date, quantity and price converted; bad text becomes NULL."""
    return conform_orders(normalize_columns(_raw(spark, tables_dir)))


def order_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order row with ``is_valid`` and the list of rules it fails."""
    return validate_orders(prepare_raw_orders(_raw(spark, tables_dir)))


def order_reject_log(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Append one error-log row per invalid raw order row; return the log."""
    lake = workspace(spark, "order_rejects", lake_dir)
    tagged = validate_orders(prepare_raw_orders(_raw(spark, tables_dir)))
    raw_cols = [c for c in tagged.columns if c not in ("is_valid", "failed_rules")]
    rejects = quarantine_rows(tagged.where(~F.col("is_valid")), ORDERS.source, now, raw_cols)
    path = f"{lake}/etl_error_log"
    insert_new_rows(spark, rejects, path, ["error_id"])
    return spark.read.parquet(path).select("error_id", "source", "raw_data", "logged_at")


def orders_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the cleansed-orders table definition found in the raw
    orders: key uniqueness, not-null after conversion, id length and price
    precision."""
    raw = normalize_columns(_raw(spark, tables_dir))
    return constraint_report(
        raw,
        {c: _converted(c) for c in ORDER_COLUMNS},
        key="order_id",
        not_null=ORDER_COLUMNS,
        max_length={"order_id": 50, "customer_id": 50, "product_id": 50},
        decimals={"unit_price": (10, 2)},
    )


def _converted(c: str):
    if c == "order_date":
        return parse_order_timestamp(c)
    if c == "quantity":
        return parse_int_text(c)
    if c == "unit_price":
        return parse_decimal_text(c, 10, 2)
    return F.col(c)


def _load(spark, tables_dir, lake_dir, now, mark, job):
    lake = workspace(spark, job, lake_dir)
    paths = LoadPaths.under(lake, "orders_cleansed")
    raw = prepare_raw_orders(_raw(spark, tables_dir))
    stats = load_once(spark, ORDERS, raw, paths, now, mark)
    return lake, paths, stats


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEANSED_SCHEMA).parquet(path).select(*CLEANSED_COLUMNS)


def order_incremental_load(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    now: dt.datetime = DEFAULT_NOW,
    mark: dt.datetime | None = None,
) -> DataFrame:
    """One validated incremental load of the raw orders; returns the cleansed table."""
    _, paths, _ = _load(spark, tables_dir, lake_dir, now, mark, "order_load")
    return read_orders(spark, paths.target)


def load_order_files(
    spark: SparkSession, path: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW, mark: dt.datetime | None = None
) -> DataFrame:
    """Load the CSV order files under ``path`` into the cleansed table; return the table.

    Every file's header is checked before any row is loaded: a file without one of the six
    order columns stops the load. Columns bind by name; ``landed_file`` is the file's name.
    Files that were loaded before add nothing.
    """
    raw = read_csv_text(start(spark), path, ORDER_COLUMNS)
    raw = raw.select(*ORDER_COLUMNS, F.col("source_name").alias("landed_file"))
    paths = LoadPaths.under(workspace(spark, "order_files", lake_dir), "orders_cleansed")
    load_once(spark, ORDERS, raw, paths, now, mark)
    return read_orders(spark, paths.target)


def order_watermark_update(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    now: dt.datetime = DEFAULT_NOW,
    previous: dt.datetime = dt.datetime(2000, 1, 1),
) -> DataFrame:
    """Run the load from ``previous`` and return the orders watermark it stores."""
    _, paths, _ = _load(spark, tables_dir, lake_dir, now, previous, "order_watermark")
    return control_marks(spark.read.parquet(paths.control)).where(F.col("entity") == "orders")


def run_audit_log(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the order load and return the run log it appends to."""
    _, paths, _ = _load(spark, tables_dir, lake_dir, now, None, "order_audit")
    return spark.read.parquet(paths.run_log).select(
        "pipeline_name", "status", "run_at", "rows_read", "rows_valid", "rows_rejected", "rows_inserted"
    )


def orders_sorted_layout(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Load the orders, then rewrite the table range-ordered by date and customer."""
    lake, paths, _ = _load(spark, tables_dir, lake_dir, now, None, "order_layout")
    out = f"{lake}/orders_sorted"
    sorted_layout(read_orders(spark, paths.target), ["order_date", "customer_id"], out)
    return read_orders(spark, out)


def order_load_replay(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Load every landed order file as its own run, in file-name order; return
    the final cleansed table."""
    lake = workspace(spark, "order_replay", lake_dir)
    paths = LoadPaths.under(lake, "orders_cleansed")
    raw = prepare_raw_orders(_raw(spark, tables_dir))
    replay_files(spark, ORDERS, raw, paths, now)
    return read_orders(spark, paths.target)


def replay_order_rejects(spark: SparkSession, lake_dir: str, now: dt.datetime) -> DataFrame:
    """Load the orders in the error log of the lake that are valid by today's rules; return the cleansed table."""
    paths = LoadPaths.under(lake_dir.rstrip("/"), "orders_cleansed")
    replay_rejects(start(spark), ORDERS, paths, now)
    return read_orders(spark, paths.target)


def entity_incremental_load(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """The validated incremental load applied to the customer extracts and the
    product catalogue; returns both runs' audit rows."""
    lake = workspace(spark, "entity_load", lake_dir)
    start(spark)
    customers = table(spark, tables_dir, "customer_snapshots")
    products = table(spark, tables_dir, "product_catalog")
    for spec, raw in ((CUSTOMERS, customers), (PRODUCTS, products)):
        load_once(spark, spec, raw, LoadPaths.under(lake, spec.name), now)
    return spark.read.parquet(f"{lake}/pipeline_run_log")


__all__ = [
    "entity_incremental_load",
    "load_order_files",
    "order_column_check",
    "order_incremental_load",
    "order_load_replay",
    "order_reject_log",
    "order_schema_conform",
    "order_validation_split",
    "order_watermark_update",
    "replay_order_rejects",
    "orders_constraint_check",
    "orders_sorted_layout",
    "run_audit_log",
]
