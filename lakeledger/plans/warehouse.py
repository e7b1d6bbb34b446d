"""Finance warehouse jobs: staging, customer and account type-2 dimensions,
the calendar, the transaction fact (full and incremental) and the declared
data tests.

Inputs: ``customer_snapshots`` and ``account_snapshots`` (three extracts
each) and ``fin_transactions`` (staged finance transactions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeledger.functions import year_month
from lakeledger.operators.checks import DataTest, run_tests
from lakeledger.operators.dedup import ASC, DESC, first_per_key
from lakeledger.operators.incremental import after_mark, merge_upsert, read_mark
from lakeledger.operators.warehouse import (
    ACCOUNT_TRACKED,
    CUSTOMER_TRACKED,
    FACT_COLUMNS,
    STAGED_CUSTOMER_COLUMNS,
    build_fact,
    calendar,
    detect_changes,
    finance_flows,
    monthly_balances,
    new_versions,
    scd2_history,
    stage_customers as stage_customer_rows,
    stage_transactions as stage_transaction_rows,
)
from lakeledger.plans.common import DEFAULT_NOW, start, table, workspace
from lakeledger.session import new_workspace
from lakeledger.sources import append_log, ensure_table, write_overwrite, write_partitioned
from lakeledger.sources.partitions import install_staged, stage_upsert

# Times at which the three extracts are applied to the dimensions.
SNAPSHOT_STEPS = [
    (1, dt.datetime(2024, 1, 1)),
    (2, dt.datetime(2024, 4, 1)),
    (3, dt.datetime(2024, 7, 1)),
]

DIM_CUSTOMER_COLUMNS = [
    "customer_key", *STAGED_CUSTOMER_COLUMNS, "effective_from", "effective_to", "is_current",
]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "opened_on"]
DIM_ACCOUNT_COLUMNS = ["account_key", *ACCOUNT_COLUMNS, "effective_from", "effective_to", "is_current"]

FACT_SCHEMA = (
    "transaction_key string, transaction_id string, customer_key string, account_key string, "
    "transaction_date_key int, transaction_date timestamp, transaction_type string, amount decimal(18,2), "
    "currency_code string, amount_usd decimal(37,8), channel string, status string, etl_loaded_at timestamp"
)


FACT_PARTITIONS = ["transaction_month"]


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(start(spark), tables_dir, "customer_snapshots")


def stage_customers(spark: SparkSession, tables_dir: str, snapshot: int = 3) -> DataFrame:
    """The customer staging table of one extract, one row per customer."""
    return stage_customer_rows(_snapshots(spark, tables_dir), snapshot)


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction staging table, one row per transaction id."""
    return stage_transaction_rows(table(start(spark), tables_dir, "fin_transactions"))


def _dimension_from(staged: DataFrame) -> DataFrame:
    """Every staged row as a current version (the starting dimension)."""
    return staged.withColumn("is_current", F.lit(1))


def customer_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract 2 labelled NEW / CHANGED / UNCHANGED against extract 1 on email,
    segment and country (a comparison with NULL is no change)."""
    snaps = _snapshots(spark, tables_dir)
    dim = _dimension_from(stage_customer_rows(snaps, 1))
    return detect_changes(stage_customer_rows(snaps, 2), dim, "customer_id", CUSTOMER_TRACKED)


def customer_scd2_new_versions(
    spark: SparkSession, tables_dir: str, now: dt.datetime = dt.datetime(2024, 4, 1)
) -> DataFrame:
    """New open versions for the new and changed customers of extract 2 only."""
    changes = customer_change_detection(spark, tables_dir)
    opened = changes.where(F.col("change_type").isin("NEW", "CHANGED"))
    return new_versions(opened, "customer_id", "customer_key", now, STAGED_CUSTOMER_COLUMNS)


def _steps(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SNAPSHOT_STEPS, "snapshot_no int, step_at timestamp")


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after applying the extracts in order (one pass)."""
    snaps = _snapshots(spark, tables_dir)
    staged = stage_customer_rows_all(snaps).join(_steps(spark), "snapshot_no")
    return scd2_history(staged, "customer_id", "customer_key", CUSTOMER_TRACKED, STAGED_CUSTOMER_COLUMNS)


def account_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account dimension after applying the extracts in order (one pass)."""
    accounts = table(start(spark), tables_dir, "account_snapshots")
    staged = _account_source_all(accounts).join(_steps(spark), "snapshot_no")
    return scd2_history(staged, "account_id", "account_key", ACCOUNT_TRACKED, ACCOUNT_COLUMNS)


def stage_customer_rows_all(snapshots: DataFrame) -> DataFrame:
    """Staged customers of every extract: one row per (snapshot, customer)."""
    return first_per_key(
        snapshots.select("snapshot_no", "extracted_at", *STAGED_CUSTOMER_COLUMNS),
        ["snapshot_no", "customer_id"],
        [("extracted_at", DESC), ("phone", ASC)],
    ).select("snapshot_no", *STAGED_CUSTOMER_COLUMNS)


def _account_source_all(accounts: DataFrame) -> DataFrame:
    rows = accounts.select("snapshot_no", *ACCOUNT_COLUMNS)
    return first_per_key(rows, ["snapshot_no", "account_id"], [("customer_id", ASC), ("account_type", ASC)])


def _write_dimension(spark: SparkSession, dim: DataFrame, path: str, columns) -> DataFrame:
    write_overwrite(dim.select(*columns), path)
    return spark.read.parquet(path).select(*columns)


def customer_dimension_scd2(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The type-2 customer dimension after the three extracts, written as a table."""
    lake = workspace(spark, "dim_customer", lake_dir)
    return _write_dimension(spark, customer_dimension(spark, tables_dir), f"{lake}/dim_customer", DIM_CUSTOMER_COLUMNS)


def account_dimension_scd2(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The type-2 account dimension after the three extracts, written as a table."""
    lake = workspace(spark, "dim_account", lake_dir)
    return _write_dimension(spark, account_dimension(spark, tables_dir), f"{lake}/dim_account", DIM_ACCOUNT_COLUMNS)


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar covering every whole year that holds a finance transaction."""
    years = table(start(spark), tables_dir, "fin_transactions").agg(
        F.min(F.year("transaction_date")).alias("lo"), F.max(F.year("transaction_date")).alias("hi")
    ).first()
    return calendar(spark, dt.date(years["lo"], 1, 1), dt.date(years["hi"], 12, 31))


def _fact(spark, tables_dir, lake, now):
    dim_c = _write_dimension(spark, customer_dimension(spark, tables_dir), f"{lake}/dim_customer", DIM_CUSTOMER_COLUMNS)
    dim_a = _write_dimension(spark, account_dimension(spark, tables_dir), f"{lake}/dim_account", DIM_ACCOUNT_COLUMNS)
    staged = stage_transaction_rows(table(spark, tables_dir, "fin_transactions"))
    return build_fact(staged, dim_c, dim_a, now), dim_c, dim_a


def fact_transactions_build(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """The finance fact over every staged transaction, merged into an empty
    fact table on ``transaction_key``."""
    lake = workspace(spark, "fact_transactions", lake_dir)
    fact, _, _ = _fact(spark, tables_dir, lake, now)
    path = f"{lake}/fact_transactions"
    stored = ensure_table(spark, f"{path}/v0", FACT_SCHEMA)
    write_overwrite(merge_upsert(stored, fact, ["transaction_key"]), f"{path}/v1")
    return spark.read.parquet(f"{path}/v1").select(*FACT_COLUMNS)


def _months_to_load(incoming: DataFrame, fact: DataFrame | None) -> dict[str, list[str]]:
    """The months of ``incoming`` in order, each with the months up to it that can hold its transactions.

    A restated transaction may stand in an earlier month, of ``incoming`` or of the stored fact.
    """
    key, month = "transaction_key", "transaction_month"
    held = incoming.select(key, month, F.col(month).alias("load"))
    if fact is not None:
        held = held.unionByName(fact.select(key, month).join(incoming.select(key), key, "left_semi").withColumn("load", F.lit(None).cast("string")))
    by_key = held.groupBy(key).agg(F.collect_set("load").alias("loads"), F.collect_set(month).alias("months"))
    pairs = by_key.select(F.explode("loads").alias("load"), "months").select("load", F.explode("months").alias("month"))
    found: dict[str, list[str]] = {}
    for load, held_in in pairs.where("month <= load").distinct().orderBy("load", "month").collect():
        found.setdefault(load, []).append(held_in)
    return found


def fact_transactions_incremental(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Maintain the fact by monthly runs past its own high-water mark.

    Each run stages one calendar month, keeps rows after the latest
    transaction date already in the fact, and upserts them on the surrogate
    key. The fact is partitioned by month, and a run rewrites only the months
    that hold or take its rows. A month that was loaded in part goes on from
    the mark, and one without later rows writes nothing.

    The rows of all months past the mark are read, staged and keyed in one
    pass and stored by month, so that a run reads its own month only.
    """
    lake = workspace(spark, "fact_incremental", lake_dir)
    dim_c = _write_dimension(spark, customer_dimension(spark, tables_dir), f"{lake}/dim_customer", DIM_CUSTOMER_COLUMNS)
    dim_a = _write_dimension(spark, account_dimension(spark, tables_dir), f"{lake}/dim_account", DIM_ACCOUNT_COLUMNS)
    raw = table(spark, tables_dir, "fin_transactions")
    root = f"{lake}/fact_transactions"
    schema = StructType.fromDDL(f"{FACT_SCHEMA}, transaction_month string")
    log = ensure_table(spark, f"{root}/_runs", "month string, version int")
    version = log.agg(F.max("version")).first()[0]
    install_staged(spark, root, version, schema, FACT_PARTITIONS)
    fact = None if version is None else spark.read.schema(schema).parquet(f"{root}/table")
    mark = None if fact is None else read_mark(fact, "transaction_date", None)

    month_of = year_month("transaction_date").alias("transaction_month")
    pending = after_mark(raw.where(F.col("transaction_date").isNotNull()), "transaction_date", mark)
    staged = stage_transaction_rows(pending.select("*", month_of), FACT_PARTITIONS)
    incoming_path = new_workspace(spark, "fact_incoming")
    write_partitioned(build_fact(staged, dim_c, dim_a, now).select("*", month_of), incoming_path, FACT_PARTITIONS)
    incoming = spark.read.schema(schema).parquet(incoming_path)
    for month, held_in in _months_to_load(incoming, fact).items():
        rows = after_mark(incoming.where(F.col("transaction_month") == month), "transaction_date", mark)
        version = (version or 0) + 1
        stage_upsert(
            spark, root, version, rows, schema, ["transaction_key"], FACT_PARTITIONS, among=F.col("transaction_month").isin(held_in)
        )
        append_log(spark.createDataFrame([(month, version)], "month string, version int"), f"{root}/_runs")
        install_staged(spark, root, version, schema, FACT_PARTITIONS)
        loaded = spark.read.schema(schema).parquet(f"{root}/table").where(F.col("transaction_month") == month)
        mark = read_mark(loaded, "transaction_date", None)
    if version is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(schema).parquet(f"{root}/table").select(*FACT_COLUMNS)


def finance_flows_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly finance flows by the customer segment and account type in force at each transaction.

    An extract that arrives later never changes the months before it.
    """
    staged = stage_transactions(spark, tables_dir)
    return finance_flows(staged, customer_dimension(spark, tables_dir), account_dimension(spark, tables_dir))


def warehouse_tests(fact: DataFrame, dim_customer: DataFrame, dim_account: DataFrame, dim_date: DataFrame) -> list[DataTest]:
    """The fourteen declared tests of the star schema."""
    return [
        DataTest("fact_transactions", "transaction_key", "unique"),
        DataTest("fact_transactions", "transaction_key", "not_null"),
        DataTest("fact_transactions", "customer_key", "not_null"),
        DataTest("fact_transactions", "customer_key", "relationships", (dim_customer, "customer_key")),
        DataTest("fact_transactions", "account_key", "not_null"),
        DataTest("fact_transactions", "account_key", "relationships", (dim_account, "account_key")),
        DataTest("fact_transactions", "amount", "not_null"),
        DataTest("fact_transactions", "amount", "expression", F.col("amount") >= 0),
        DataTest("dim_customer", "customer_key", "unique"),
        DataTest("dim_customer", "customer_key", "not_null"),
        DataTest("dim_customer", "customer_id", "not_null"),
        DataTest("dim_customer", "is_current", "accepted_values", [0, 1]),
        DataTest("dim_date", "date_key", "unique"),
        DataTest("dim_date", "date_key", "not_null"),
    ]


def warehouse_build(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Build and write both dimensions, the calendar and the fact, then run the
    fourteen data tests over the written tables; failures are reported."""
    lake = workspace(spark, "warehouse", lake_dir)
    fact, dim_c, dim_a = _fact(spark, tables_dir, lake, now)
    write_overwrite(fact, f"{lake}/fact_transactions")
    write_overwrite(date_dimension(spark, tables_dir), f"{lake}/dim_date")
    models = {
        "fact_transactions": spark.read.parquet(f"{lake}/fact_transactions"),
        "dim_customer": dim_c,
        "dim_date": spark.read.parquet(f"{lake}/dim_date"),
    }
    return run_tests(models, warehouse_tests(models["fact_transactions"], dim_c, dim_a, models["dim_date"]))


def account_monthly_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end snapshot of every account: money in, money out and running balance in USD."""
    return monthly_balances(table(start(spark), tables_dir, "fin_transactions"))


__all__ = [
    "account_monthly_balances",
    "account_dimension_scd2",
    "customer_change_detection",
    "customer_dimension_scd2",
    "customer_scd2_new_versions",
    "date_dimension",
    "fact_transactions_build",
    "fact_transactions_incremental",
    "finance_flows_by_segment",
    "stage_customers",
    "stage_transactions",
    "warehouse_build",
]
