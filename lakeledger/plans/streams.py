"""Streaming jobs over the raw event feed (``event_feed``) and the event table
(``pos_events``), plus the batch reconciliation of real-time and history.

Each job starts a checkpointed stream over the table's files, drains what has
landed (``availableNow``) and returns the table it maintains. Pass the same
``lake_dir`` again to resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.plans.common import start, table, workspace
from lakeledger.sources import table_path
from lakeledger.streaming.feed import INGESTED_SCHEMA, QUARANTINE_SCHEMA
from lakeledger.streaming.jobs import (
    REFRESH_LOG_SCHEMA,
    dedup_events,
    ingest_feed,
    live_minutes,
    minute_counts,
    read_live_sales,
    read_minute_counts,
    read_sliding_store_sales,
    refresh_views,
    route_events,
    store_minutes,
    stream_source,
)
from lakeledger.streaming.sinks import read_rows

MONEY = "decimal(38,2)"


def _source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its files: a folder of part files is
    watched as a folder; a single ``<name>.parquet`` file is picked out of
    ``tables_dir`` by name."""
    start(spark)
    stored = table(spark, tables_dir, name)
    path = table_path(tables_dir, name)
    files = stored.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        return stream_source(spark, tables_dir, f"{name}.parquet", stored.schema)
    return stream_source(spark, path, "*.parquet", stored.schema)


def _event_schema(spark: SparkSession, tables_dir: str) -> str:
    return table(spark, tables_dir, "pos_events").schema.simpleString()[len("struct<"):-1].replace(":", " ")


def sales_event_ingest(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the raw feed into typed, validated events; bad messages are
    quarantined with their body and reasons. Returns the valid events."""
    lake = workspace(spark, "event_ingest", lake_dir)
    ingest_feed(_source(spark, tables_dir, "event_feed"), lake)
    return read_rows(spark, f"{lake}/events", INGESTED_SCHEMA)


def event_quarantine(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The messages the feed ingest rejects, with raw body and reasons."""
    lake = workspace(spark, "event_ingest", lake_dir)
    ingest_feed(_source(spark, tables_dir, "event_feed"), lake)
    return read_rows(spark, f"{lake}/quarantine", QUARANTINE_SCHEMA)


def event_routing(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Route valid feed events to the real-time and history tables, each event
    once; returns the history table."""
    lake = workspace(spark, "event_routing", lake_dir)
    route_events(_source(spark, tables_dir, "event_feed"), lake)
    return read_rows(spark, f"{lake}/history", INGESTED_SCHEMA)


def stream_event_dedup(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The event table streamed with repeated deliveries dropped (first kept)."""
    lake = workspace(spark, "event_dedup", lake_dir)
    schema = _event_schema(spark, tables_dir)
    dedup_events(_source(spark, tables_dir, "pos_events"), lake, schema)
    return read_rows(spark, f"{lake}/dedup", schema)


def stream_tpm_counts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Continuous events-per-minute counts over everything that has landed, in any order."""
    lake = workspace(spark, "tpm", lake_dir)
    minute_counts(_source(spark, tables_dir, "pos_events"), lake)
    return read_minute_counts(spark, lake)


def stream_live_sales(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Continuous live totals: revenue, events and distinct stores of the last five minutes,
    as of every minute of the event stream; late files correct earlier minutes."""
    lake = workspace(spark, "live_sales", lake_dir)
    live_minutes(_source(spark, tables_dir, "pos_events"), lake)
    return read_live_sales(spark, lake)


def stream_sliding_store_sales(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Continuous one-hour revenue per store sliding each minute."""
    lake = workspace(spark, "sliding", lake_dir)
    store_minutes(_source(spark, tables_dir, "pos_events"), lake)
    return read_sliding_store_sales(spark, lake)


def stream_view_refresh(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Refresh the live dashboard views per micro-batch; returns the refresh log."""
    lake = workspace(spark, "view_refresh", lake_dir)
    schema = _event_schema(spark, tables_dir)
    refresh_views(_source(spark, tables_dir, "pos_events"), lake, schema)
    return read_rows(spark, f"{lake}/refresh_log", REFRESH_LOG_SCHEMA)


def reconcile(realtime: DataFrame, history: DataFrame) -> DataFrame:
    """Per store and UTC ingestion day on either side: counts, amounts, deltas
    and a MATCH / MISMATCH status (NULL stores match each other)."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("store_id", F.to_date("ingestion_time").alias("event_date")).agg(
            F.count(F.lit(1)).alias(f"{name}_events"), F.sum("amount").alias(f"{name}_amount")
        )

    rt = side(realtime, "realtime")
    hi = side(history, "history").withColumnRenamed("store_id", "_s").withColumnRenamed("event_date", "_d")
    joined = rt.join(
        hi, rt["store_id"].eqNullSafe(hi["_s"]) & (rt["event_date"] == hi["_d"]), "full_outer"
    )
    r_events = F.coalesce(F.col("realtime_events"), F.lit(0)).cast("long")
    h_events = F.coalesce(F.col("history_events"), F.lit(0)).cast("long")
    r_amount = F.coalesce(F.col("realtime_amount"), F.lit(0)).cast(MONEY)
    h_amount = F.coalesce(F.col("history_amount"), F.lit(0)).cast(MONEY)
    out = joined.select(
        F.when(F.col("event_date").isNotNull(), F.col("store_id")).otherwise(F.col("_s")).alias("store_id"),
        F.coalesce(F.col("event_date"), F.col("_d")).alias("event_date"),
        r_events.alias("realtime_events"),
        h_events.alias("history_events"),
        r_amount.alias("realtime_amount"),
        h_amount.alias("history_amount"),
        (r_events - h_events).alias("count_delta"),
        (r_amount - h_amount).cast(MONEY).alias("amount_delta"),
    )
    return out.withColumn(
        "status",
        F.when((F.col("count_delta") == 0) & (F.col("amount_delta") == 0), "MATCH").otherwise("MISMATCH"),
    )


def realtime_history_reconcile(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Reconcile the raw event table against its deduplicated history."""
    history = stream_event_dedup(spark, tables_dir, lake_dir)
    return reconcile(table(spark, tables_dir, "pos_events"), history)


__all__ = [
    "event_quarantine",
    "event_routing",
    "realtime_history_reconcile",
    "sales_event_ingest",
    "stream_event_dedup",
    "stream_live_sales",
    "stream_sliding_store_sales",
    "stream_tpm_counts",
    "stream_view_refresh",
]
