import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeledger.operators.cleanse import bronze_to_silver, dedup_latest, quality_filter, quality_report
from lakeledger.operators.dedup import ASC, DESC, first_per_key
from lakeledger.operators.marts import recency_frequency_monetary
from lakeledger.operators import upsert
from lakeledger.operators.upsert import apply_landing_batches
from lakeledger.operators.checks import layer_checks
from lakeledger.plans import lake
from lakeledger.sources.layout import sorted_layout, zorder_layout
from tests.conftest import tables
from tests.frames import assert_same_rows, spark_rows
from tests.helpers import BRONZE_SCHEMA, bronze_row, ts, write_tables

NOW = dt.datetime(2025, 1, 1)


def test_quality_report_counts_nulls_and_non_positive_separately(spark):
    rows = [bronze_row("a", 1, 5.0), bronze_row(None, -1, 5.0), bronze_row("b", 0, 5.0), bronze_row("c", None, 5.0)]
    report = quality_report(spark.createDataFrame(rows, BRONZE_SCHEMA)).first()
    assert (report.total_rows, report.null_rows, report.negative_rows, report.valid_rows) == (4, 2, 2, 1)


def test_latest_usable_row_wins(spark):
    rows = [
        bronze_row("t", 1, 5.0, ts(2024, 1, 1)),
        bronze_row("t", 2, 5.0, ts(2024, 1, 2)),
        bronze_row("t", 0, 5.0, ts(2024, 1, 3)),
        bronze_row("u", 1, 5.0, None),
        bronze_row("u", 3, 5.0, ts(2024, 1, 1)),
    ]
    df = dedup_latest(quality_filter(spark.createDataFrame(rows, BRONZE_SCHEMA)))
    got = {r.transaction_id: r.quantity for r in df.collect()}
    assert got == {"t": 2, "u": 3}


def test_silver_cleans_codes_and_computes_exact_amounts(spark):
    rows = [bronze_row("t", 3, 0.15, store="  S9 ", region=" north "), bronze_row("n", 1, 2.5, region=None)]
    silver = {r.transaction_id: r for r in bronze_to_silver(spark.createDataFrame(rows, BRONZE_SCHEMA), NOW).collect()}
    assert silver["t"].store_id == "S9" and silver["t"].region == "NORTH"
    assert silver["t"].total_amount == 0.45
    assert silver["n"].region is None
    assert silver["t"].txn_date == dt.date(2024, 1, 1) and silver["t"].silver_loaded_at == NOW


def test_recency_is_measured_from_latest_date_in_data(spark):
    rows = [
        bronze_row("1", 1, 10.0, ts(2024, 1, 1), customer="a"),
        bronze_row("2", 1, 20.0, ts(2024, 1, 5), customer="a"),
        bronze_row("3", 1, 7.0, ts(2024, 1, 10), customer="b"),
    ]
    rfm = recency_frequency_monetary(bronze_to_silver(spark.createDataFrame(rows, BRONZE_SCHEMA), NOW))
    got = {r.customer_id: (r.recency_days, r.frequency, r.monetary_value) for r in rfm.collect()}
    assert got == {"a": (5, 2, 30.0), "b": (0, 1, 7.0)}


def test_refresh_twice_leaves_tables_unchanged(spark, scratch):
    data = tables("sf0.001")
    first = spark_rows(lake.medallion_refresh(spark, data, scratch))
    again = spark_rows(lake.medallion_refresh(spark, data, scratch))
    assert_same_rows(again, first)
    marts = spark_rows(spark.read.parquet(f"{scratch}/gold/daily_store_sales"))
    assert len(marts) > 0


def test_gold_totals_reconcile_with_silver(spark):
    for row in lake.silver_gold_reconciliation(spark, tables("sf0.01")).collect():
        assert row.matched, row


def test_every_layer_is_checked(spark):
    silver = spark.createDataFrame(
        [("a", "S1", "P1", None, "NORTH"), ("a", "S1", "P9", ts(2024, 1, 1), "north"), ("b", None, "P1", ts(2024, 1, 1), "NORTH"), ("c", "S2", None, ts(2024, 1, 1), None)],
        "transaction_id string, store_id string, product_id string, transaction_date timestamp, region string",
    )
    stores = spark.createDataFrame([("S1", "NORTH"), ("S2", "SOUTH")], "store_id string, region string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    report = spark.createDataFrame([(9, 0, 4, 5)], "total_rows long, null_rows long, negative_rows long, valid_rows long")
    marts = spark.createDataFrame([("customer_rfm", True), ("daily_store_sales", False)], "mart string, matched boolean")
    assert {tuple(r) for r in layer_checks(report, silver, stores, products, marts).collect()} == {
        ("bronze", "null_required", 0, "pass"), ("bronze", "not_positive", 4, "fail"),
        ("silver", "duplicate_id", 1, "fail"), ("silver", "null_date", 1, "fail"), ("silver", "unknown_store", 1, "fail"),
        ("silver", "unknown_product", 2, "fail"), ("silver", "wrong_region", 2, "fail"),
        ("gold", "customer_rfm", 0, "pass"), ("gold", "daily_store_sales", 1, "fail"),
    }


def test_quality_gate_reports_ten_checks(spark):
    found = lake.lake_quality_gate(spark, tables("sf0.001")).collect()
    assert len(found) == 10 and {r.check_name for r in found if r.layer == "gold" and r.failures == 0} == {"customer_rfm", "daily_store_sales", "product_monthly_performance"}


def _upsert_input(spark):
    rows = [
        bronze_row("a", 1, 1.0, ts(2024, 1, 1), region="NORTH", landed=ts(2024, 1, 1, 8)),
        bronze_row("b", 1, 2.0, ts(2024, 1, 1), region="NORTH", landed=ts(2024, 1, 1, 9)),
        # day 2 restates a with an older business date and moves it to another region
        bronze_row("a", 5, 1.0, ts(2023, 12, 1), region="SOUTH", landed=ts(2024, 1, 2, 8)),
        bronze_row("c", 0, 1.0, ts(2024, 1, 2), landed=ts(2024, 1, 2, 9)),
        # day 3 restates b twice; the later business date wins inside the day
        bronze_row("b", 7, 2.0, ts(2024, 1, 3), landed=ts(2024, 1, 3, 8)),
        bronze_row("b", 8, 2.0, ts(2024, 1, 4), landed=ts(2024, 1, 3, 9)),
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_upsert_by_landing_day_equals_catch_up_and_is_idempotent(spark, scratch):
    bronze = _upsert_input(spark)
    for day in (dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)):
        daily = apply_landing_batches(spark, bronze, f"{scratch}/daily", NOW, through=day)
    rerun = apply_landing_batches(spark, bronze, f"{scratch}/daily", NOW)
    assert rerun == daily
    caught_up = apply_landing_batches(spark, bronze, f"{scratch}/once", NOW)
    one = spark_rows(spark.read.parquet(daily).select("transaction_id", "quantity", "region", "txn_year"))
    two = spark_rows(spark.read.parquet(caught_up).select("transaction_id", "quantity", "region", "txn_year"))
    assert_same_rows(one, two)
    got = {r[0]: (r[1], r[2]) for r in one}
    assert got == {"a": (5.0, "SOUTH"), "b": (8.0, "NORTH")}
    regions = spark.read.parquet(daily).where(F.col("transaction_id") == "a").select("region").collect()
    assert [r.region for r in regions] == ["SOUTH"]


def test_rows_that_land_later_on_an_applied_day_are_loaded(spark, scratch):
    bronze = _upsert_input(spark)
    early = bronze.where(F.col("landed_at") < F.lit("2024-01-03 09:00:00").cast("timestamp"))  # the last day's second row is yet to come
    apply_landing_batches(spark, early, f"{scratch}/twice", NOW)
    twice = apply_landing_batches(spark, bronze, f"{scratch}/twice", NOW)
    assert apply_landing_batches(spark, bronze, f"{scratch}/twice", NOW) == twice
    once = apply_landing_batches(spark, bronze, f"{scratch}/once", NOW)
    columns = ("transaction_id", "quantity", "region", "transaction_date")
    assert_same_rows(spark_rows(spark.read.parquet(twice).select(*columns)), spark_rows(spark.read.parquet(once).select(*columns)))


def test_layout_rewrites_keep_every_row(spark, scratch):
    silver = lake.silver_transform(spark, tables("sf0.01"))
    zorder_layout(silver, ["store_id", "product_id"], f"{scratch}/z", rows_per_file=2000)
    sorted_layout(silver, ["txn_date", "customer_id"], f"{scratch}/s", rows_per_file=2000)
    base = spark_rows(silver)
    for name in ("z", "s"):
        assert_same_rows(spark_rows(spark.read.parquet(f"{scratch}/{name}").select(*silver.columns)), base)
    files = spark.read.parquet(f"{scratch}/s").select(F.input_file_name().alias("f"), "txn_date")
    spans = files.groupBy("f").agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi")).orderBy("lo").collect()
    assert len(spans) > 1
    for a, b in zip(spans, spans[1:]):
        assert a.hi <= b.lo


def test_zorder_files_cover_narrower_key_ranges_than_input(spark, scratch):
    silver = lake.silver_transform(spark, tables("sf0.01"))
    silver.repartition(8).write.parquet(f"{scratch}/plain")
    zorder_layout(spark.read.parquet(f"{scratch}/plain"), ["store_id", "product_id"], f"{scratch}/z", rows_per_file=2000)

    def mean_store_span(path):
        per_file = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.countDistinct("store_id").alias("n"))
        return per_file.agg(F.avg("n")).first()[0]

    assert mean_store_span(f"{scratch}/z") < mean_store_span(f"{scratch}/plain")


def _partition_keys(spark, path):
    names = set()
    for f in spark.read.parquet(path).inputFiles():
        names |= {seg.split("=")[0] for seg in f.split("/") if "=" in seg}
    return names


def test_refresh_writes_each_layer_with_its_partitioning(spark, scratch):
    lake.medallion_refresh(spark, tables("sf0.001"), scratch)
    assert _partition_keys(spark, f"{scratch}/silver") == {"txn_year", "txn_month", "region"}
    assert _partition_keys(spark, f"{scratch}/gold/daily_store_sales") == {"region", "txn_date"}
    assert _partition_keys(spark, f"{scratch}/gold/product_monthly_performance") == {"txn_year", "txn_month"}
    assert _partition_keys(spark, f"{scratch}/gold/customer_rfm") == set()
    report = spark.read.parquet(f"{scratch}/bronze_quality_report").first()
    assert report.total_rows == spark.read.parquet(f"{tables('sf0.001')}/bronze_txn.parquet").count()


def test_dedup_combines_on_the_map_side(spark):
    plan = lake.bronze_dedup_latest(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan


def test_one_hot_key_is_deduplicated_like_any_other(spark):
    # A third of the rows share one transaction id.
    rows = [bronze_row("hot", q, 1.0, ts(2024, 1, 1 + q % 28)) for q in range(1, 301)]
    rows += [bronze_row(f"k{i}", 1, 1.0) for i in range(600)]
    df = dedup_latest(quality_filter(spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(16)))
    hot = df.where(F.col("transaction_id") == "hot").collect()
    assert len(hot) == 1 and hot[0].transaction_date == ts(2024, 1, 28) and hot[0].quantity == 279
    assert df.count() == 601


def test_clustered_rewrite_keeps_rows_in_fewer_files(spark, scratch):
    data = tables("sf0.01")
    clustered = lake.silver_clustered_rewrite(spark, data, scratch)
    assert_same_rows(spark_rows(clustered), spark_rows(lake.silver_transform(spark, data)))
    plain = len(spark.read.parquet(f"{scratch}/silver").inputFiles())
    packed = len(spark.read.parquet(f"{scratch}/silver_clustered").inputFiles())
    assert packed <= plain


def test_blank_and_missing_regions_stay_apart_in_partitioned_tables(spark, scratch):
    rows = [bronze_row("1", region=" "), bronze_row("2", region=None), bronze_row("3", region="north")]
    folder = write_tables(spark, f"{scratch}/tables", {"bronze_txn": spark.createDataFrame(rows, BRONZE_SCHEMA)})
    expected = {"1": "", "2": None, "3": "NORTH"}
    for job in (lake.medallion_refresh, lake.silver_clustered_rewrite, lake.silver_incremental_upsert):
        assert {r.transaction_id: r.region for r in job(spark, folder, f"{scratch}/{job.__name__}").collect()} == expected
    daily = lake.daily_store_sales(spark, folder, f"{scratch}/daily").collect()
    assert len(daily) == 3 and {r.region for r in daily} == {"", None, "NORTH"}


def test_upserts_rewrite_touched_partitions_only(spark, scratch, monkeypatch):
    """A run that stops before or after its rows are staged is finished by the next one."""
    rows = [
        bronze_row("a", date=ts(2024, 1, 1), landed=ts(2024, 1, 1)), bronze_row("b", date=ts(2024, 2, 1), region=None, landed=ts(2024, 1, 1)),
        bronze_row("c", date=ts(2024, 3, 1), region="A [b]%", landed=ts(2024, 1, 1)), bronze_row("d", date=ts(2024, 3, 1), region="", landed=ts(2024, 1, 1)),
        bronze_row("c", date=ts(2024, 2, 2), region=None, qty=4, landed=ts(2024, 1, 2)), bronze_row("e", date=ts(2024, 2, 2), region="NEW", landed=ts(2024, 1, 2)),
    ]
    bronze, path = spark.createDataFrame(rows, BRONZE_SCHEMA), f"{scratch}/silver"

    def files():
        return {file for file in spark.read.parquet(f"{path}/table").inputFiles()}

    def content():
        return {r.transaction_id: (r.quantity, r.txn_month, r.region) for r in lake.read_silver(spark, f"{path}/table").collect()}

    apply_landing_batches(spark, bronze, path, NOW, through=ts(2024, 1, 1).date())
    before, old = files(), content()
    assert len(before) == 4
    for step, calls_before in (("append_log", 0), ("install_staged", 1)):
        with monkeypatch.context() as stopped:
            left = [None] * calls_before
            stopped.setattr(upsert, step, lambda *args: left.pop())  # the call after the last one fails
            with pytest.raises(IndexError):
                apply_landing_batches(spark, bronze, path, NOW)
        assert files() == before and content() == old
    apply_landing_batches(spark, bronze, path, NOW)
    assert content() == {"a": (1, 1, "NORTH"), "b": (1, 2, None), "c": (4, 2, None), "d": (1, 3, ""), "e": (1, 2, "NEW")}
    kept = before & files()
    assert len(kept) == 2 and all("txn_month=1" in file or "txn_month=3" in file for file in kept)
    after = files()
    apply_landing_batches(spark, bronze, path, NOW)
    assert files() == after


def test_first_rows_are_read_back_from_their_sort_keys(spark):
    """Every value is shuffled once, whatever its type, direction or nulls."""
    day, late = dt.date(2024, 1, 5), ts(2024, 1, 5, 6, 7, 8, 9)
    rows = [
        ("a", late, day, -3, 0.5, "y", "p"), ("a", late, day, -3, 0.5, "x", None), ("a", late, day, -3, 0.5, "x", "q"), ("a", None, day, 9, 9.5, "x", "q"),
        ("b", None, None, None, None, None, None), (None, late, None, 2, None, "z", "p"), (None, late, day, 2, None, "z", "p"), (None, late, day, 2, None, "z", "p"),
    ]
    df = spark.createDataFrame(rows, "id string, at timestamp, day date, n smallint, price double, code string, rest string")
    found = first_per_key(df, ["id"], [("at", DESC), ("day", DESC), ("n", DESC), ("price", DESC), ("code", ASC)])
    assert found.dtypes == df.dtypes
    assert {tuple(row) for row in found.collect()} == {rows[2], rows[4], rows[6]}
    winner = found._jdf.queryExecution().analyzed().children().apply(0).schema().apply("w").dataType()
    assert winner.length() == 2 * (len(df.columns) - 1)
