"""Checks for jobs whose results SQL does not state: round trips, reruns,
partitions of the input and brute-force recomputation."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from lakeledger.operators.anomalies import decompose
from lakeledger.plans import bi, orders, realtime, streams, warehouse
from tests.conftest import tables
from tests.frames import assert_same_rows, spark_rows


def test_model_refresh_writes_what_each_page_job_returns(spark, scratch):
    data = tables("sf0.01")
    written = {r.table_name: r for r in bi.bi_model_refresh(spark, data, scratch).collect()}
    assert set(bi.PAGES) <= set(written)
    for name in ("executive_summary", "regional_breakdown", "customer_segments"):
        stored = spark.read.parquet(written[name].path)
        assert_same_rows(spark_rows(stored), spark_rows(getattr(bi, name)(spark, data)))


def test_entity_loads_insert_each_key_once(spark, scratch):
    data = tables("odd")
    first = {r.pipeline_name: r for r in orders.entity_incremental_load(spark, data, scratch).collect()}
    customers = spark.read.parquet(f"{data}/customer_snapshots.parquet")
    assert first["pipeline_customers_etl"].rows_read == customers.count()
    loaded = spark.read.parquet(f"{scratch}/customers")
    assert loaded.count() == loaded.select("customer_id").distinct().count()
    again = orders.entity_incremental_load(spark, data, scratch).where(F.col("rows_inserted") > 0)
    assert again.count() == 2


def test_quarantine_and_valid_events_partition_the_feed(spark, scratch):
    data = tables("odd")
    valid = streams.sales_event_ingest(spark, data, scratch)
    bad = streams.event_quarantine(spark, data, scratch)
    feed = spark.read.parquet(f"{data}/event_feed.parquet")
    assert valid.count() + bad.count() == feed.count()
    assert valid.join(bad, "feed_offset").count() == 0
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_seasonal_flags_match_a_per_store_recomputation(spark):
    data = tables("sf0.01")
    series = realtime.store_minute_series(spark, data).collect()
    expected = set()
    for store in {r.store_id for r in series}:
        rows = sorted((r for r in series if r.store_id == store), key=lambda r: r.bin_start)
        _, _, flags, _ = decompose(np.array([float(r.revenue) for r in rows]))
        expected |= {(store, r.bin_start, int(f)) for r, f in zip(rows, flags) if f != 0}
    got = {(r.store_id, r.bin_start, r.anomaly) for r in realtime.revenue_anomalies_30m(spark, data).collect()}
    assert got == expected and got


def test_calendar_covers_whole_years_with_unique_keys(spark):
    cal = warehouse.date_dimension(spark, tables("sf0.01"))
    rows = cal.orderBy("full_date").collect()
    assert rows[0].full_date == dt.date(2024, 1, 1) and rows[-1].full_date == dt.date(2024, 12, 31)
    assert len(rows) == 366 == len({r.date_key for r in rows})
    assert rows[59].date_key == 20240229 and rows[0].day_of_week == 1 and rows[0].week_start == dt.date(2024, 1, 1)
