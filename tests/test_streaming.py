import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lakeledger.operators.realtime import live_sales
from lakeledger.streaming.feed import EVENT_COLUMNS, INGESTED_SCHEMA, parse_events
from lakeledger.streaming.jobs import (
    dedup_events,
    live_minutes,
    minute_counts,
    read_live_sales,
    read_minute_counts,
    read_sliding_store_sales,
    route_events,
    store_minutes,
    stream_source,
)
from lakeledger.streaming.sinks import read_rows
from tests.conftest import tables
from tests.frames import assert_same_rows, spark_rows
from tests.helpers import EVENT_SCHEMA

GOOD = (
    '{"event_id":"e1","transaction_id":"t1","store_id":"S1","region":"NORTH","product_id":"p1",'
    '"quantity":2,"unit_price":1.5,"amount":3.0,"currency":"GBP","event_timestamp":"2024-06-17T05:55:26Z"}'
)


def feed(spark, bodies):
    rows = [(i, dt.datetime(2024, 6, 17, 6, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "feed_offset long, ingestion_time timestamp, body string")


def test_required_fields_and_json_types_are_enforced(spark):
    bodies = [
        GOOD,
        GOOD.replace('"store_id":"S1",', ""),
        GOOD[:-10],
        GOOD.replace('"quantity":2', '"quantity":"2"'),
        GOOD.replace('"event_timestamp":"2024-06-17T05:55:26Z"', '"event_timestamp":"2024-06-17T05:55:26.5+00:00"'),
        GOOD.replace('"store_id":"S1"', '"store_id":null,"extra":1'),
    ]
    got = {r.feed_offset: r.reasons for r in parse_events(feed(spark, bodies)).collect()}
    assert got == {
        0: [], 1: ["missing:store_id"], 2: ["malformed_json"], 3: ["wrong_type:quantity"],
        4: [], 5: ["missing:store_id"],
    }
    nanos = GOOD.replace("05:55:26Z", "05:55:26.123456789Z")
    assert parse_events(feed(spark, [nanos])).first().event_timestamp == dt.datetime(2024, 6, 17, 5, 55, 26, 123456)
    first = parse_events(feed(spark, [GOOD])).select(*EVENT_COLUMNS).first()
    assert first.cashier_id is None and str(first.amount) == "3.00" and first.quantity == 2


def test_minute_counts_resume_from_checkpoint_without_double_counting(spark, scratch):
    src = os.path.join(scratch, "landing")
    events = spark.read.parquet(f"{tables('sf0.01')}/pos_events.parquet")
    cut = dt.datetime(2024, 6, 13)
    events.where(F.col("ingestion_time") < cut).coalesce(1).write.parquet(os.path.join(src, "a"))
    schema = events.schema
    lake = os.path.join(scratch, "lake")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        minute_counts(stream, lake)

    run()
    events.where(F.col("ingestion_time") >= cut).coalesce(1).write.parquet(os.path.join(src, "b"))
    run()
    run()
    got = read_minute_counts(spark, lake)
    expected = events.groupBy(F.window("ingestion_time", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("tpm")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tpm"
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_windows_count_files_that_land_days_out_of_order(spark, scratch):
    def event(number, store, amount, *time):
        return (f"e{number}", "t", store, "NORTH", "p", "n", 1, None, amount, "GBP", "card", None, None, dt.datetime(2024, 6, *time))

    landings = [
        [event(1, "S1", Decimal(5), 15, 12, 0, 30), event(2, None, None, 15, 12, 0)],
        [event(3, "S1", Decimal(2), 10, 9, 59, 59), event(4, "S1", Decimal(7), 15, 12, 0)],
        [event(5, "S1", Decimal(-5), 15, 12, 30)],
    ]
    src, lake = os.path.join(scratch, "landing"), os.path.join(scratch, "lake")
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    for number, rows in enumerate(landings):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, str(number)))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        minute_counts(stream, lake)
        store_minutes(stream, lake)
    counts = {r.window_start: r.tpm for r in read_minute_counts(spark, lake).collect()}
    assert counts == {dt.datetime(2024, 6, 15, 12, 0): 3, dt.datetime(2024, 6, 10, 9, 59): 1, dt.datetime(2024, 6, 15, 12, 30): 1}

    expected = {}
    for _, _, store, *_, amount, _, _, _, _, time in (row for rows in landings for row in rows):
        for back in range(60):
            start = time.replace(second=0) - dt.timedelta(minutes=back)
            revenue, n = expected.get((start, store), (None, 0))
            expected[start, store] = (revenue if amount is None else (revenue or 0) + amount, n + 1)
    got = read_sliding_store_sales(spark, lake).collect()
    assert {(r.window_start, r.store_id): (r.revenue, r.txn_count) for r in got} == expected
    assert len(got) == len(expected) and all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in got)


def sale(number, store, amount, *time, name="n"):
    return (f"e{number}", "t", store, "NORTH", "p", name, 1, None, amount and Decimal(amount), "GBP", "card", None, None, dt.datetime(2024, 6, *time))


def landed(spark, folder, rows, name):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
    return spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def test_copies_are_dropped_however_late_they_arrive(spark, scratch):
    source, lake = os.path.join(scratch, "landing"), os.path.join(scratch, "lake")
    first = [sale(1, "S1", 5, 1, 12), sale(1, "S9", 6, 1, 13), sale(2, None, 1, 1, 12, name="b"), sale(2, None, 1, 1, 12, name="a"), sale(2, None, 1, 1, 12, name=None)]
    dedup_events(landed(spark, source, first, "a"), lake, EVENT_SCHEMA)
    late = [sale(1, "S1", 7, 4, 13), sale(3, "S1", 8, 4, 12), sale(3, "S1", 8, 4, 12)]
    events = landed(spark, source, late, "b")
    for _ in range(2):  # a rerun finds nothing new
        dedup_events(events, lake, EVENT_SCHEMA)
        assert_same_rows(spark_rows(read_rows(spark, f"{lake}/dedup", EVENT_SCHEMA)), [first[0], first[3], late[1]])
    dedup_events(landed(spark, source, [sale(2, "S1", 8, 30, 12)], "c"), lake, EVENT_SCHEMA)
    assert read_rows(spark, f"{lake}/dedup", EVENT_SCHEMA).count() == 3


def test_live_totals_equal_the_batch_query_at_every_minute(spark, scratch):
    source, lake = os.path.join(scratch, "landing"), os.path.join(scratch, "lake")
    landings = [
        [sale(1, "S1", 5, 15, 12, 0), sale(2, "S2", None, 15, 12, 0, 1), sale(2, "S2", 3, 15, 12, 4, 59)],
        [sale(3, "S1", 2, 10, 9, 59, 59), sale(4, None, 7, 15, 12, 3), sale(5, "S3", -5, 15, 12, 5)],
    ]
    rows = []
    for name, landing in zip("ab", landings):
        live_minutes(landed(spark, source, landing, name), lake)
        rows += landing
        events = spark.createDataFrame(rows, EVENT_SCHEMA)
        got = {r.as_of: tuple(r)[1:] for r in read_live_sales(spark, lake).collect()}
        minutes = {(r[-1] + dt.timedelta(seconds=59)).replace(second=0) + dt.timedelta(minutes=n) for r in rows for n in range(5)}
        assert got == {at: tuple(live_sales(events, at, dt.timedelta(minutes=5)).first()) for at in minutes}


def test_routing_keeps_first_delivery_once_and_replays_change_nothing(spark, scratch):
    data = tables("sf0.01")
    schema = spark.read.parquet(f"{data}/event_feed.parquet").schema
    lake = os.path.join(scratch, "lake")
    route_events(stream_source(spark, data, "event_feed.parquet", schema), lake)
    first = spark_rows(read_rows(spark, f"{lake}/history", INGESTED_SCHEMA))
    route_events(stream_source(spark, data, "event_feed.parquet", schema), lake)
    assert_same_rows(spark_rows(read_rows(spark, f"{lake}/history", INGESTED_SCHEMA)), first)
    ids = [r[2] for r in first]
    assert len(ids) == len(set(ids))


def test_json_files_read_with_corrupt_records_kept(spark, scratch):
    from lakeledger.sources import read_json

    folder = os.path.join(scratch, "json")
    feed(spark, [GOOD, "not json at all"]).select("body").write.text(folder)
    df = read_json(spark, folder, spark.createDataFrame([], "event_id string, quantity long").schema)
    rows = {r.event_id: r for r in df.collect()}
    assert rows["e1"].quantity == 2 and rows["e1"]._corrupt_record is None
    assert rows[None]._corrupt_record == "not json at all"


def test_view_refresh_follows_each_landing(spark, scratch):
    from lakeledger.streaming.jobs import REFRESH_LOG_SCHEMA, refresh_views

    src = os.path.join(scratch, "landing")
    events = spark.read.parquet(f"{tables('sf0.01')}/pos_events.parquet")
    cut = dt.datetime(2024, 6, 13)
    events.where(F.col("ingestion_time") < cut).coalesce(1).write.parquet(os.path.join(src, "a"))
    schema = events.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    lake = os.path.join(scratch, "lake")

    def run():
        stream = spark.readStream.schema(events.schema).option("recursiveFileLookup", "true").parquet(src)
        refresh_views(stream, lake, schema)

    run()
    first = read_rows(spark, f"{lake}/refresh_log", REFRESH_LOG_SCHEMA).agg(F.max("as_of")).first()[0]
    events.where(F.col("ingestion_time") >= cut).coalesce(1).write.parquet(os.path.join(src, "b"))
    run()
    last = read_rows(spark, f"{lake}/refresh_log", REFRESH_LOG_SCHEMA).agg(F.max("as_of")).first()[0]
    assert first < cut <= last == events.agg(F.max("ingestion_time")).first()[0]
    top = spark.read.parquet(f"{lake}/views/top_products_1h").count()
    assert 0 < top <= 10


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from lakeledger.plans import streams
    from tests.helpers import write_tables

    events = spark.read.parquet(f"{tables('sf0.01')}/pos_events.parquet")
    folder = write_tables(spark, os.path.join(scratch, "tables"), {"pos_events": events.repartition(4)})
    got = streams.stream_tpm_counts(spark, folder, os.path.join(scratch, "lake"))
    expected = events.groupBy(F.window("ingestion_time", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("tpm")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tpm"
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))
