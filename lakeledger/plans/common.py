"""Defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeledger.session import new_workspace, use_utc
from lakeledger.sources import read_table

# Load time stamped by batch refreshes unless a run passes its own.
DEFAULT_NOW = dt.datetime(2025, 1, 1, 0, 0, 0)


def start(spark: SparkSession) -> SparkSession:
    """Pin UTC for the job's calendar fields."""
    return use_utc(spark)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def workspace(spark: SparkSession, job: str, given: str | None) -> str:
    return given.rstrip("/") if given else new_workspace(spark, job)


#: Jobs that return the rows of another one, by another way.
SAME_ROWS = {
    "fact_transactions_incremental": "fact_transactions_build",
    "medallion_refresh": "silver_transform",
    "order_csv_load": "order_incremental_load",
    "orders_sorted_layout": "order_incremental_load",
    "silver_clustered_rewrite": "silver_transform",
}


def reference_sql(name: str) -> str | None:
    """Reference SQL (DuckDB dialect, tables as views under their names) that
    states what job ``name`` returns, when one is kept beside the jobs."""
    from importlib import resources

    path = resources.files("lakeledger.plans").joinpath("sql", f"{SAME_ROWS.get(name, name)}.sql")
    return path.read_text() if path.is_file() else None
