"""Streaming jobs: feed ingest with quarantine, routing with dedup, windowed
counts, sliding store sales and view refresh.

All jobs checkpoint their progress, write through idempotent micro-batch
sinks (``sinks``), and can run continuously or, with ``available_now``, drain
whatever has landed and stop (the form used for scheduled catch-up runs).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from lakeledger.operators.anomalies import flag_series
from lakeledger.operators.dedup import ASC, first_per_key
from lakeledger.sources.sinks import absent_keys
from lakeledger.operators.realtime import minute_series, running_revenue, top_products
from lakeledger.streaming.feed import (
    INGESTED_SCHEMA,
    QUARANTINE_SCHEMA,
    invalid_events,
    parse_events,
    valid_events,
)
from lakeledger.streaming.sinks import (
    before_batch,
    ensure_batch_table,
    read_rows,
    read_since,
    write_batch,
)

# How far back a re-sent copy of an event is looked for; copies arriving
# later than this after the first delivery are not recognised.
DEDUP_HORIZON = dt.timedelta(days=1)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(spark: SparkSession, folder: str, glob: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` whose names match ``glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_feed(feed: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Parse the raw feed; valid events go to ``<root>/events``, rejects with
    their raw body and reasons to ``<root>/quarantine``."""
    spark = feed.sparkSession
    ensure_batch_table(spark, f"{root}/events", INGESTED_SCHEMA)
    ensure_batch_table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_events(batch).persist()
        write_batch(valid_events(parsed), f"{root}/events", batch_id)
        write_batch(invalid_events(parsed), f"{root}/quarantine", batch_id)
        parsed.unpersist()

    return _run(feed.writeStream.foreachBatch(per_batch), f"{root}/_checkpoints/ingest", available_now)


def first_deliveries(
    batch: DataFrame,
    batch_id: int,
    seen_root: str,
    schema: str,
    order: str,
    horizon: dt.timedelta,
) -> DataFrame:
    """Rows of ``batch`` that are the first delivery of their ``event_id``:
    the earliest copy within the batch (by ``order``), dropped when an earlier
    batch already wrote that id within ``horizon`` before the batch."""
    first = first_per_key(batch, ["event_id"], [(order, ASC)])
    earliest = batch.agg(F.min("ingestion_time")).first()[0]
    if earliest is None:
        return first
    spark = batch.sparkSession
    seen = before_batch(spark, seen_root, batch_id, schema, since=earliest - horizon).select("event_id")
    return absent_keys(first, seen, ["event_id"]).select(*batch.columns)


def route_events(
    feed: DataFrame, root: str, horizon: dt.timedelta = DEDUP_HORIZON, available_now: bool = True
) -> StreamingQuery:
    """Send each valid event once to the real-time table (``<root>/realtime``)
    and the history table (``<root>/history``); re-sent copies are dropped."""
    spark = feed.sparkSession
    for name in ("history", "realtime"):
        ensure_batch_table(spark, f"{root}/{name}", INGESTED_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        events = valid_events(parse_events(batch)).persist()
        new = first_deliveries(events, batch_id, f"{root}/history", INGESTED_SCHEMA, "feed_offset", horizon).persist()
        write_batch(new, f"{root}/history", batch_id)
        write_batch(new, f"{root}/realtime", batch_id)
        new.unpersist()
        events.unpersist()

    return _run(feed.writeStream.foreachBatch(per_batch), f"{root}/_checkpoints/route", available_now)


def dedup_events(events: DataFrame, root: str, schema: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first delivery (earliest ingestion) of each event id in ``<root>/dedup``,
    however late other copies arrive.

    The ids seen are keyed state, dealt out by their hash and kept on disk with a
    checkpoint, so a batch looks up only its own ids and memory does not grow with them.
    An id is new when all its copies arrived with the current batch.
    """
    spark = events.sparkSession
    ensure_batch_table(spark, f"{root}/dedup", schema)
    arrived = {"first_batch": F.min("arrived"), "last_batch": F.max("arrived")}
    first = first_per_key(events.withColumn("arrived", F.current_timestamp()), ["event_id"], [("ingestion_time", ASC)], arrived)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first_batch = last_batch").drop("arrived", *arrived)
        write_batch(new, f"{root}/dedup", batch_id)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:  # a query keeps the settings it started with
        return _run(first.writeStream.outputMode("update").foreachBatch(per_batch), f"{root}/_checkpoints/dedup", available_now)
    finally:
        spark.conf.set(STATE_STORE, before)


def _minute_sink(events: DataFrame, root: str, schema: str, checkpoint: str, totals, available_now: bool) -> StreamingQuery:
    """Write the per-minute ``totals`` of each micro-batch to ``root``.

    The totals of all batches add up, so files may land in any order, however
    late, and no open window has to be held as state.
    """
    ensure_batch_table(events.sparkSession, root, schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("ingestion_time").isNotNull())
        write_batch(totals(timed.withColumn("minute", F.date_trunc("minute", "ingestion_time"))), root, batch_id)

    return _run(events.writeStream.foreachBatch(per_batch), checkpoint, available_now)


MINUTE_COUNTS_SCHEMA = "minute timestamp, tpm long"


def minute_counts(events: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Count events per clock minute of ingestion time; ``read_minute_counts`` adds the batches up."""

    def totals(batch: DataFrame) -> DataFrame:
        return batch.groupBy("minute").agg(F.count(F.lit(1)).alias("tpm"))

    return _minute_sink(events, f"{root}/tpm", MINUTE_COUNTS_SCHEMA, f"{root}/_checkpoints/tpm", totals, available_now)


def read_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per minute over everything that ``minute_counts`` has read."""
    counts = read_rows(spark, f"{root}/tpm", MINUTE_COUNTS_SCHEMA).groupBy("minute").agg(F.sum("tpm").alias("tpm"))
    return counts.select(
        F.col("minute").alias("window_start"), (F.col("minute") + F.expr("interval 1 minute")).alias("window_end"), "tpm"
    )


STORE_MINUTES_SCHEMA = "minute timestamp, store_id string, region string, revenue decimal(38,2), priced long, txn_count long"


def store_minutes(events: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Sum revenue and events per store and minute; ``read_sliding_store_sales`` builds the hours."""

    def totals(batch: DataFrame) -> DataFrame:
        return batch.groupBy("minute", "store_id", "region").agg(
            F.sum("amount").cast("decimal(38,2)").alias("revenue"),
            F.count("amount").alias("priced"),
            F.count(F.lit(1)).alias("txn_count"),
        )

    return _minute_sink(events, f"{root}/sliding", STORE_MINUTES_SCHEMA, f"{root}/_checkpoints/sliding", totals, available_now)


def read_sliding_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """One-hour revenue and event count per store, in windows sliding each minute.

    A minute enters the window that starts 59 minutes before it and has left the
    one that starts a minute after it. Running sums over these two changes give
    every window without a copy of the minute in each of its 60 windows.
    """
    sums = ["revenue", "priced", "txn_count"]
    minutes = read_rows(spark, f"{root}/sliding", STORE_MINUTES_SCHEMA)
    enters = F.struct((F.col("minute") - F.expr("interval 59 minutes")).alias("at"), F.lit(1).alias("sign"))
    leaves = F.struct((F.col("minute") + F.expr("interval 1 minute")).alias("at"), F.lit(-1).alias("sign"))
    changes = (
        minutes.select("store_id", "region", *sums, F.explode(F.array(enters, leaves)).alias("change"))
        .groupBy("store_id", "region", F.col("change.at").alias("at"))
        .agg(*(F.sum(F.when(F.col("change.sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in sums))
    )
    by_store = Window.partitionBy("store_id", "region").orderBy("at")
    running = by_store.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select(
        "store_id",
        "region",
        "at",
        F.lead("at").over(by_store).alias("until"),
        *(F.sum(c).over(running).alias(c) for c in sums),
    ).where("txn_count > 0")
    starts = F.sequence("at", F.col("until") - F.expr("interval 1 minute"), F.expr("interval 1 minute"))
    return levels.withColumn("window_start", F.explode(starts)).select(
        "window_start",
        (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
        "store_id",
        "region",
        F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(38,2)").alias("revenue"),
        "txn_count",
    )


LIVE_MINUTES = 5
LIVE_SCHEMA = "minute timestamp, store_id string, revenue decimal(38,2), txn_count long"


def live_minutes(events: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Sum revenue and events per store and minute; ``read_live_sales`` builds the live totals.

    Here a minute ends with its full stroke, as the windows do: it holds what was ingested
    after the one before.
    """

    def totals(batch: DataFrame) -> DataFrame:
        before = F.timestamp_micros(F.unix_micros("ingestion_time") - 1)
        ends = F.date_trunc("minute", before) + F.expr("interval 1 minute")
        return batch.groupBy(ends.alias("minute"), "store_id").agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("txn_count")
        )

    return _minute_sink(events, f"{root}/live", LIVE_SCHEMA, f"{root}/_checkpoints/live", totals, available_now)


def read_live_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, events and distinct stores of the last five minutes, for every minute with any.

    All batches read so far add up, so an event counts in each of its windows however late
    its file came. Stores are counted exactly, from one row for each store and window.
    """
    minutes = read_rows(spark, f"{root}/live", LIVE_SCHEMA).groupBy("minute", "store_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("txn_count").alias("txn_count")
    )
    last = F.col("minute") + F.expr(f"interval {LIVE_MINUTES - 1} minutes")
    windows = minutes.withColumn("as_of", F.explode(F.sequence("minute", last, F.expr("interval 1 minute"))))
    stores = windows.groupBy("as_of", "store_id").agg(F.sum("revenue").alias("revenue"), F.sum("txn_count").alias("txn_count"))
    return stores.groupBy("as_of").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"), F.sum("txn_count").alias("transaction_count"), F.count("store_id").alias("unique_stores")
    )


REFRESH_LOG_SCHEMA = "view_name string, as_of timestamp, row_count long"


def refresh_views(
    events: DataFrame, root: str, schema: str, available_now: bool = True, lookback: dt.timedelta = dt.timedelta(days=1)
) -> StreamingQuery:
    """Land each micro-batch in the hot table, then recompute the anomaly,
    top-product and running-revenue views as of the latest landed event.

    Views are recomputed from the hot table restricted to ``lookback`` before
    that moment, so the cost per batch does not grow with history.
    """
    spark = events.sparkSession
    ensure_batch_table(spark, f"{root}/hot", schema)
    ensure_batch_table(spark, f"{root}/refresh_log", REFRESH_LOG_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/hot", batch_id)
        # The latest landed event: this batch's latest, or an earlier batch's
        # as recorded in the refresh log (never a scan of the hot table).
        candidates = [
            batch.agg(F.max("ingestion_time")).first()[0],
            read_rows(spark, f"{root}/refresh_log", REFRESH_LOG_SCHEMA)
            .where(F.col("view_name").isNotNull())
            .agg(F.max("as_of"))
            .first()[0],
        ]
        candidates = [c for c in candidates if c is not None]
        if not candidates:
            return
        as_of = max(candidates)
        recent = read_since(spark, f"{root}/hot", schema, as_of - lookback)
        views = {
            "revenue_anomalies_30m": flag_series(minute_series(recent, as_of + dt.timedelta(microseconds=1))),
            "top_products_1h": top_products(recent, as_of, dt.timedelta(hours=1)),
            "running_revenue_today": running_revenue(recent, as_of + dt.timedelta(microseconds=1)),
        }
        log = []
        for name, view in views.items():
            path = f"{root}/views/{name}"
            view.write.mode("overwrite").parquet(path)
            log.append((name, as_of, spark.read.parquet(path).count()))
        write_batch(spark.createDataFrame(log, REFRESH_LOG_SCHEMA), f"{root}/refresh_log", batch_id)

    return _run(events.writeStream.foreachBatch(per_batch), f"{root}/_checkpoints/views", available_now)
