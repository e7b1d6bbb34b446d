"""Bronze, silver and gold lake jobs over the point-of-sale lines (``bronze_txn``).

Silver keeps one cleansed row per transaction; the gold marts aggregate it by
day and store, by product and month, and by customer. The refresh job writes
every layer and rerunning it over the same bronze rewrites identical tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeledger.operators.cleanse import (
    SILVER_SCHEMA,
    bronze_to_silver,
    dedup_latest,
    quality_filter,
    quality_report,
)
from lakeledger.operators.checks import layer_checks
from lakeledger.operators.customers import rfm_scores
from lakeledger.operators.marts import (
    daily_customers_estimate,
    daily_sales,
    product_performance,
    recency_frequency_monetary,
)
from lakeledger.operators.restatements import revenue_restatements
from lakeledger.operators.upsert import SILVER_PARTITIONS, apply_landing_batches
from lakeledger.plans.common import DEFAULT_NOW, start, table, workspace
from lakeledger.functions import ts_literal
from lakeledger.sources import ingest_typed_files, insert_new_rows, read_partitioned, write_overwrite, write_partitioned, zorder_layout

BRONZE_SCHEMA = (
    "transaction_id string, store_id string, product_id string, customer_id string, quantity int, "
    "unit_price double, transaction_date timestamp, region string, landed_at timestamp"
)

DAILY_SCHEMA = StructType(
    [
        StructField("txn_date", DateType()),
        StructField("store_id", StringType()),
        StructField("region", StringType()),
        StructField("total_revenue", DoubleType()),
        StructField("units_sold", LongType()),
        StructField("transaction_count", LongType()),
        StructField("unique_customers", LongType()),
        StructField("avg_unit_price", DoubleType()),
        StructField("gold_loaded_at", TimestampType()),
    ]
)

PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("txn_year", IntegerType()),
        StructField("txn_month", IntegerType()),
        StructField("monthly_revenue", DoubleType()),
        StructField("units_sold", LongType()),
        StructField("stores_selling", LongType()),
        StructField("avg_price", DoubleType()),
        StructField("gold_loaded_at", TimestampType()),
    ]
)

DAILY_PARTITIONS = ["region", "txn_date"]
PRODUCT_PARTITIONS = ["txn_year", "txn_month"]
CLUSTER_COLUMNS = ["store_id", "product_id"]


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(start(spark), tables_dir, "bronze_txn")


def _silver(spark: SparkSession, tables_dir: str, now: dt.datetime) -> DataFrame:
    return bronze_to_silver(_bronze(spark, tables_dir), now)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SILVER_SCHEMA, SILVER_PARTITIONS)


def bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of bronze: total, missing required values, non-positive, usable."""
    return quality_report(_bronze(spark, tables_dir))


def bronze_quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with an id and a positive quantity and price, unchanged."""
    return quality_filter(_bronze(spark, tables_dir))


def bronze_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable bronze row per transaction, the latest by transaction date."""
    return dedup_latest(quality_filter(_bronze(spark, tables_dir)))


def silver_transform(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Silver rows: deduplicated bronze with amount, calendar parts, clean codes."""
    return _silver(spark, tables_dir, now)


def _write_silver(silver: DataFrame, path: str, bronze: DataFrame | None = None) -> None:
    """Write silver partitioned by year, month and region; with ``bronze``,
    also clustered on store and product, taking the clustering boundaries
    from the bronze keys (cleaned the same way) instead of recomputing silver."""
    if bronze is None:
        write_partitioned(silver, path, SILVER_PARTITIONS)
        return
    keys = bronze.select(F.trim(F.col("store_id")).alias("store_id"), "product_id")
    zorder_layout(
        silver,
        CLUSTER_COLUMNS,
        path,
        partition_by=SILVER_PARTITIONS,
        sample_from=keys,
        # Every core writes a contiguous run of partition folders.
        min_tasks=silver.sparkSession.sparkContext.defaultParallelism,
    )


def write_marts(spark: SparkSession, silver: DataFrame, lake: str, now: dt.datetime) -> dict[str, str]:
    """Write the three gold marts of ``silver`` under ``lake``; return their paths."""
    paths = {
        "daily_store_sales": f"{lake}/gold/daily_store_sales",
        "product_monthly_performance": f"{lake}/gold/product_monthly_performance",
        "customer_rfm": f"{lake}/gold/customer_rfm",
    }
    write_partitioned(daily_sales(silver, now), paths["daily_store_sales"], DAILY_PARTITIONS)
    write_partitioned(
        product_performance(silver, now), paths["product_monthly_performance"], PRODUCT_PARTITIONS
    )
    write_overwrite(recency_frequency_monetary(silver), paths["customer_rfm"])
    return paths


def refresh_lake(
    spark: SparkSession, tables_dir: str, lake: str, now: dt.datetime = DEFAULT_NOW
) -> dict[str, str]:
    """Full bronze -> silver -> gold refresh into ``lake``; returns table paths.

    Steps: the bronze quality report; silver, partitioned by year, month and
    region and clustered on store and product; then the gold marts, computed
    from the written silver so it is scanned, not recomputed, three times.
    """
    bronze = _bronze(spark, tables_dir)
    write_overwrite(quality_report(bronze), f"{lake}/bronze_quality_report")
    silver_path = f"{lake}/silver"
    _write_silver(bronze_to_silver(bronze, now), silver_path, bronze)
    silver = read_silver(spark, silver_path)
    paths = write_marts(spark, silver, lake, now)
    paths["silver"] = silver_path
    paths["bronze_quality_report"] = f"{lake}/bronze_quality_report"
    return paths


def medallion_refresh(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Refresh every layer and return the silver table as written."""
    lake = workspace(spark, "medallion", lake_dir)
    paths = refresh_lake(spark, tables_dir, lake, now)
    return read_silver(spark, paths["silver"])


def _mart_job(spark, tables_dir, lake_dir, now, name, build, schema, partitions) -> DataFrame:
    lake = workspace(spark, name, lake_dir)
    path = f"{lake}/gold/{name}"
    mart = build(_silver(spark, tables_dir, now))
    if partitions:
        write_partitioned(mart, path, partitions)
    else:
        write_overwrite(mart, path)
    if schema is None:
        return spark.read.parquet(path)
    return read_partitioned(spark, path, schema, partitions)


def daily_store_sales(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Gold daily sales per store and region, written partitioned by region and date."""
    return _mart_job(
        spark, tables_dir, lake_dir, now, "daily_store_sales",
        lambda s: daily_sales(s, now), DAILY_SCHEMA, DAILY_PARTITIONS,
    )


def daily_store_totals(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Daily sales per store and region straight from the bronze rows; writes nothing."""
    return daily_sales(_silver(spark, tables_dir, now), now)


def product_monthly_performance(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Gold monthly sales per product, written partitioned by year and month."""
    return _mart_job(
        spark, tables_dir, lake_dir, now, "product_monthly_performance",
        lambda s: product_performance(s, now), PRODUCT_SCHEMA, PRODUCT_PARTITIONS,
    )


def customer_rfm(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Gold recency / frequency / monetary value per customer, written unpartitioned."""
    return _mart_job(
        spark, tables_dir, lake_dir, now, "customer_rfm",
        recency_frequency_monetary, None, (),
    )


def daily_unique_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: silver rows and an estimate of distinct customers (about 1% error)."""
    return daily_customers_estimate(_silver(spark, tables_dir, DEFAULT_NOW))


def silver_gold_reconciliation(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """After a refresh, compare each mart's revenue and unit totals with silver's."""
    lake = workspace(spark, "reconcile", lake_dir)
    return reconcile_marts(spark, refresh_lake(spark, tables_dir, lake, now))


def reconcile_marts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Revenue and unit totals of the written marts against those of the silver table."""
    silver = spark.read.parquet(paths["silver"])
    silver_revenue = silver.select(F.sum("total_amount")).scalar()
    silver_units = silver.select(F.sum("quantity").cast("long")).scalar()
    marts = [
        ("daily_store_sales", "total_revenue", "units_sold"),
        ("product_monthly_performance", "monthly_revenue", "units_sold"),
        ("customer_rfm", "monetary_value", None),
    ]
    totals = None
    for name, revenue, units in marts:
        gold = spark.read.parquet(paths[name]).agg(
            F.sum(revenue).alias("gold_revenue"),
            (F.sum(units).cast("long") if units else F.lit(None).cast("long")).alias("gold_units"),
        ).select(F.lit(name).alias("mart"), "*")
        totals = gold if totals is None else totals.unionByName(gold)
    both = totals.select(
        "*", silver_revenue.alias("silver_revenue"), silver_units.alias("silver_units")
    )
    revenue_ok = F.abs(F.col("gold_revenue") - F.col("silver_revenue")) <= F.lit(1e-9) * F.greatest(
        F.abs(F.col("silver_revenue")), F.abs(F.col("gold_revenue"))
    )
    units_ok = F.col("gold_units").isNull() | (F.col("gold_units") == F.col("silver_units"))
    return both.select(
        "mart",
        "silver_revenue",
        "gold_revenue",
        "silver_units",
        "gold_units",
        F.coalesce(revenue_ok & units_ok, F.lit(False)).alias("matched"),
    )


def lake_quality_gate(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Refresh every layer, then check each one; returns the failures of every check.

    A failed check is reported, never raised, so that one run shows all that is wrong.
    """
    lake = workspace(spark, "quality_gate", lake_dir)
    paths = refresh_lake(spark, tables_dir, lake, now)
    stores = table(spark, tables_dir, "store_directory")
    products = table(spark, tables_dir, "product_catalog")
    return layer_checks(
        spark.read.parquet(paths["bronze_quality_report"]), read_silver(spark, paths["silver"]), stores, products, reconcile_marts(spark, paths)
    )


def silver_clustered_rewrite(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Rewrite a freshly written silver table clustered on store and product.

    The rewrite reads the stored silver, bit-interleaves range buckets of
    ``store_id`` and ``product_id`` and writes fewer, larger files in the same
    partition layout to a new location; rows are unchanged.
    """
    lake = workspace(spark, "silver_cluster", lake_dir)
    plain = f"{lake}/silver"
    _write_silver(_silver(spark, tables_dir, now), plain)
    clustered = f"{lake}/silver_clustered"
    zorder_layout(read_silver(spark, plain), CLUSTER_COLUMNS, clustered, partition_by=SILVER_PARTITIONS)
    return read_silver(spark, clustered)


def silver_incremental_upsert(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Upsert bronze into silver by landing day, the incoming row replacing the
    stored one per transaction; returns silver after every pending day is applied."""
    lake = workspace(spark, "silver_upsert", lake_dir)
    bronze = _bronze(spark, tables_dir)
    path = apply_landing_batches(spark, bronze, f"{lake}/silver", now)
    return read_silver(spark, path)




def bronze_event_landing(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Land every raw feed message untransformed in the bronze layer with its
    source name and load time; offsets already landed are not added again."""
    lake = workspace(spark, "bronze_events", lake_dir)
    feed = table(start(spark), tables_dir, "event_feed")
    landed = feed.select(
        "feed_offset",
        "ingestion_time",
        "body",
        F.lit("event_feed").alias("source_name"),
        ts_literal(now).alias("bronze_loaded_at"),
    )
    path = f"{lake}/bronze/event_feed"
    insert_new_rows(spark, landed, path, ["feed_offset"])
    return spark.read.parquet(path)


def ingest_sales_files(spark: SparkSession, path: str, lake_dir: str | None = None, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Ingest raw point-of-sale files, CSV and JSON, into the typed bronze table; return the table.

    Nothing is filtered, trimmed or corrected. Files that were ingested before add nothing.
    """
    lake = workspace(start(spark), "bronze_files", lake_dir)
    return ingest_typed_files(spark, path, BRONZE_SCHEMA, f"{lake}/bronze/sales", f"{lake}/progress/sales", now)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, frequency and spend relative to all others."""
    return rfm_scores(_silver(spark, tables_dir, DEFAULT_NOW))


def daily_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales day's transactions and revenue after every landing day that changed them."""
    return revenue_restatements(_bronze(spark, tables_dir))


__all__ = [
    "customer_rfm_scores",
    "daily_revenue_restatements",
    "ingest_sales_files",
    "lake_quality_gate",
    "bronze_dedup_latest",
    "bronze_quality_filter",
    "bronze_quality_report",
    "customer_rfm",
    "daily_store_sales",
    "daily_unique_customers_approx",
    "medallion_refresh",
    "product_monthly_performance",
    "silver_clustered_rewrite",
    "silver_gold_reconciliation",
    "silver_incremental_upsert",
    "silver_transform",
    "bronze_event_landing",
]
