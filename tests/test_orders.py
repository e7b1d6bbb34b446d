import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeledger.operators.loads import LoadPaths, load_once, replay_files
from lakeledger.operators.orders import ORDERS, conform_orders, prepare_raw_orders, validate_orders
from lakeledger.plans import orders
from lakeledger.operators.orders import CLEANSED_COLUMNS
from tests.conftest import tables
from tests.frames import assert_same_rows, spark_rows
from tests.helpers import RAW_ORDERS_SCHEMA

NOW = dt.datetime(2025, 1, 1)


def raw(spark, rows, schema=RAW_ORDERS_SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_each_rule_is_reported_and_valid_plus_invalid_is_the_input(spark):
    rows = [
        ("o1", "c1", "2024-01-05 10:00:00", "p1", "2", "3.50", "f1"),
        ("o2", "c1", "not a date", "p1", "2", "3.50", "f1"),
        ("o3", "c1", "2024-01-05", "p1", "0", "3.50", "f1"),
        ("o4", "c1", "2024-01-05", "p1", " 2 ", None, "f1"),
        ("o5", " ", "2024-02-30", "p" * 51, "two", "1.999", "f1"),
    ]
    tagged = {r.order_id: r for r in validate_orders(raw(spark, rows)).collect()}
    assert tagged["o1"].is_valid and tagged["o1"].failed_rules == []
    assert tagged["o2"].failed_rules == ["bad_date"]
    assert tagged["o3"].failed_rules == ["bad_quantity"]
    assert tagged["o4"].failed_rules == ["bad_price"]
    assert tagged["o5"].failed_rules == ["missing_id", "long_id", "bad_date", "bad_quantity", "bad_price"]
    assert sum(r.is_valid for r in tagged.values()) == 1 and len(tagged) == 5


def test_order_dates_may_have_a_fraction_of_a_second(spark, scratch):
    dates = {
        "o0": "2024-01-05 10:00:00", "o1": " 2024-01-05 10:00:01.5 ", "o6": "2024-01-05 10:00:02.123456", "o7": "2024-01-05 10:00:03.1234567",
        "point": "2024-01-05 10:00:04.", "day": "2024-01-05", "t": "2024-01-05T10:00:00", "none": None,
    }
    rows = raw(spark, [(name, "c", date, "p", "1", "1.00", "f1") for name, date in dates.items()])
    assert {r.order_id for r in validate_orders(rows).where("is_valid").collect()} == {"o0", "o1", "o6", "day"}
    paths = LoadPaths.under(scratch, "orders_cleansed")
    load_once(spark, ORDERS, rows, paths, NOW)
    loaded = {r.order_id: r.order_date for r in spark.read.parquet(paths.target).collect()}
    assert loaded == {
        "o0": dt.datetime(2024, 1, 5, 10), "o1": dt.datetime(2024, 1, 5, 10, 0, 1, 500000),
        "o6": dt.datetime(2024, 1, 5, 10, 0, 2, 123456), "day": dt.datetime(2024, 1, 5),
    }
    conformed = {r.order_id for r in conform_orders(rows).where("order_date is not null").collect()}
    assert conformed == {"o0", "day"}


def test_any_positive_whole_quantity_is_valid(spark):
    amounts = {"1": True, " 007 ": True, "99999999999": True, "0": False, "-3": False, "1.0": False, "": False}
    rows = raw(spark, [(text, "c", "2024-01-05", "p", text, "1.00", "f1") for text in amounts])
    tagged = {r.quantity: "bad_quantity" not in r.failed_rules for r in validate_orders(rows).collect()}
    assert tagged == amounts


def test_replay_goes_on_with_the_next_file(spark, scratch):
    """A later call computes new files only, from the mark that the logged ones left."""
    rows = [
        ("o1", "c", "2024-01-01", "p", "1", "1.00", "f01"), ("o2", "c", "2024-01-03", "p", "1", "1.00", "f02"),
        ("o3", "c", "2024-01-02", "p", "1", "1.00", "f03"), ("o2", "c", "2024-01-09", "p", "9", "1.00", "f03"), ("o4", "c", "2024-01-04", "p", "1", "1.00", "f04"),
    ]
    paths = LoadPaths.under(scratch, "orders_cleansed")
    assert replay_files(spark, ORDERS, raw(spark, rows[:2]), paths, NOW) == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)]
    # an attempt that stopped after it had written the last order, before the run log
    spark.read.parquet(paths.target).where("order_id = 'o2'").withColumns(
        {"order_id": F.lit("o4"), "order_date": F.lit(dt.datetime(2024, 1, 4))}
    ).coalesce(1).write.mode("append").parquet(paths.target)
    assert replay_files(spark, ORDERS, raw(spark, rows), paths, NOW) == [dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4)]
    assert sorted(r.order_id for r in spark.read.parquet(paths.target).collect()) == ["o1", "o2", "o4"]
    assert replay_files(spark, ORDERS, raw(spark, rows), paths, NOW) == []


def test_headers_are_normalised_before_the_required_check(spark):
    df = raw(spark, [("o1", "c1", "2024-01-05", "p1", "1", "1.00", "f1")]).withColumnRenamed("order_id", " Order_ID ")
    assert "order_id" in prepare_raw_orders(df).columns
    with pytest.raises(ValueError, match="quantity"):
        prepare_raw_orders(raw(spark, [("o1", "c1", "2024-01-05", "p1", "1", "1.00", "f1")]).drop("quantity"))


def test_mark_filters_strictly_and_never_moves_back(spark, scratch):
    paths = LoadPaths.under(scratch, "orders_cleansed")
    rows = [
        ("o9", "c", "2024-01-09", "p", "1", "1.00", "f1"),
        ("o10", "c", "2024-01-10", "p", "1", "1.00", "f1"),
        ("o11", "c", "2024-01-11", "p", "1", "1.00", "f1"),
    ]
    stats = load_once(spark, ORDERS, raw(spark, rows), paths, NOW, dt.datetime(2024, 1, 10))
    assert stats["rows_inserted"] == 1 and stats["new_mark"] == dt.datetime(2024, 1, 11)
    bad = [("o12", "c", "garbage", "p", "1", "1.00", "f2")]
    stats = load_once(spark, ORDERS, raw(spark, bad), paths, NOW)
    assert stats["rows_inserted"] == 0 and stats["new_mark"] == dt.datetime(2024, 1, 11)
    assert [r.order_id for r in spark.read.parquet(paths.target).collect()] == ["o11"]


def test_identical_rejects_are_logged_once_per_occurrence(spark, scratch):
    paths = LoadPaths.under(scratch, "orders_cleansed")
    rows = [("o1", "c", "bad", "p", "1", "1.00", "f1")] * 2
    load_once(spark, ORDERS, raw(spark, rows), paths, NOW)
    load_once(spark, ORDERS, raw(spark, rows), paths, NOW)
    log = spark.read.parquet(paths.error_log).collect()
    assert len(log) == 2 and len({r.error_id for r in log}) == 2
    assert log[0].raw_data.startswith('{"order_id":"o1","customer_id":"c","order_date":"bad"')


def test_load_rerun_adds_nothing(spark, scratch):
    first = spark_rows(orders.order_incremental_load(spark, tables("sf0.01"), scratch))
    again = spark_rows(orders.order_incremental_load(spark, tables("sf0.01"), scratch))
    assert_same_rows(again, first)
    runs = spark.read.parquet(f"{scratch}/pipeline_run_log").orderBy("rows_inserted").collect()
    assert [r.rows_inserted for r in runs][0] == 0


def _sequential_replay(spark, raw_df, root):
    """Brute force: one real load per landed file, in name order."""
    paths = LoadPaths.under(root, "orders_cleansed")
    for f in sorted(r[0] for r in raw_df.select("landed_file").distinct().collect()):
        load_once(spark, ORDERS, raw_df.where(F.col("landed_file") == f), paths, NOW)
    return spark.read.parquet(paths.target)


def test_replay_equals_one_load_per_file(spark, scratch):
    rows = [
        ("o1", "c", "2024-01-01 10:00:00", "p", "1", "1.00", "f01"),
        ("o2", "c", "2024-01-01 12:00:00", "p", "1", "1.00", "f01"),
        # re-sent with a later date: its id is loaded, so it never replaces and never moves the mark
        ("o1", "c", "2024-01-03 09:00:00", "p", "4", "1.00", "f02"),
        ("o3", "c", "2024-01-01 11:00:00", "p", "1", "1.00", "f02"),
        # late file: rows at or before the mark are lost
        ("o4", "c", "2024-01-01 09:00:00", "p", "1", "1.00", "f03"),
        ("o5", "c", "2024-01-02 09:00:00", "p", "1", "1.00", "f03"),
        ("o6", "c", "not a date", "p", "1", "1.00", "f03"),
        ("o7", "c", "2024-01-01 13:00:00", "p", "1", "1.00", "f04"),
        ("o7", "c", "2024-01-01 13:00:00", "p", "1", "1.00", "f04"),
    ]
    raw_df = raw(spark, rows)
    expected = spark_rows(_sequential_replay(spark, raw_df, f"{scratch}/seq"))
    paths = LoadPaths.under(f"{scratch}/fix", "orders_cleansed")
    marks = replay_files(spark, ORDERS, raw_df, paths, NOW)
    got = spark_rows(spark.read.parquet(paths.target))
    assert_same_rows(got, expected)
    assert sorted(r[0] for r in got) == ["o1", "o2", "o5"]
    assert marks[-1] == dt.datetime(2024, 1, 2, 9)
    replay_files(spark, ORDERS, raw_df, paths, NOW)
    assert_same_rows(spark_rows(spark.read.parquet(paths.target)), expected)


def test_replay_matches_sequential_loads_on_real_files(spark, scratch):
    # The brute force runs one Spark load per file, so it is limited to the
    # first landed files; the replay itself processes them all at once.
    raw_df = prepare_raw_orders(spark.read.parquet(f"{tables('sf0.01')}/raw_orders.parquet"))
    first = [r[0] for r in raw_df.select("landed_file").distinct().orderBy("landed_file").limit(20).collect()]
    part = raw_df.where(F.col("landed_file").isin(first)).persist()
    expected = spark_rows(_sequential_replay(spark, part, f"{scratch}/seq"))
    paths = LoadPaths.under(f"{scratch}/fix", "orders_cleansed")
    replay_files(spark, ORDERS, part, paths, NOW)
    assert_same_rows(spark_rows(spark.read.parquet(paths.target)), expected)


def test_reject_log_keeps_every_invalid_row_once(spark, scratch):
    data = tables("odd")
    log = orders.order_reject_log(spark, data, scratch)
    again = orders.order_reject_log(spark, data, scratch)
    invalid = orders.order_validation_split(spark, data).where(~F.col("is_valid")).count()
    assert log.count() == invalid == again.count()
    assert log.select("error_id").distinct().count() == invalid


def test_orders_load_from_landed_csv_files(spark, scratch):
    from lakeledger.functions import enforce_schema
    from lakeledger.sources import read_csv_text

    landing = f"{scratch}/landing"
    raw_df = spark.read.parquet(f"{tables('sf0.01')}/raw_orders.parquet")
    raw_df.withColumnRenamed("order_id", " Order_ID ").write.option("header", True).csv(landing)
    from_csv = prepare_raw_orders(read_csv_text(spark, landing))
    paths = LoadPaths.under(f"{scratch}/lake", "orders_cleansed")
    load_once(spark, ORDERS, from_csv, paths, NOW)
    expected = spark_rows(orders.order_incremental_load(spark, tables("sf0.01"), f"{scratch}/direct"))
    assert_same_rows(spark_rows(spark.read.parquet(paths.target).select(*CLEANSED_COLUMNS)), expected)
    typed = enforce_schema(read_csv_text(spark, landing), "order_id string, quantity int")
    assert typed.columns == ["order_id", "quantity"] and typed.where(F.col("quantity").isNull()).count() > 0


def test_landing_files_is_insert_only_per_file(spark, scratch):
    from lakeledger.sources.landing import land_files

    src = f"{scratch}/incoming"
    raw_df = spark.read.parquet(f"{tables('sf0.001')}/raw_orders.parquet")
    first_files = raw_df.where(F.col("landed_file") < "orders_2024")
    first_files.write.option("header", True).csv(f"{src}/a")
    landed = land_files(spark, src, "csv", f"{scratch}/bronze", NOW)
    assert landed.count() == first_files.count()
    assert land_files(spark, src, "csv", f"{scratch}/bronze", NOW).count() == first_files.count()
    raw_df.where(F.col("landed_file") >= "orders_2024").write.option("header", True).csv(f"{src}/b")
    landed = land_files(spark, src, "csv", f"{scratch}/bronze", NOW)
    assert landed.count() == raw_df.count()
    assert set(landed.columns) >= {"order_id", "landed_file", "source_file", "bronze_loaded_at"}


def test_constraint_report_catches_each_violation(spark, scratch):
    from tests.helpers import write_tables

    rows = [
        ("o1", "c1", "2024-01-01", "p1", "1", "1.234", "f"),
        ("o1", "c1", "2024-01-01", "p1", "1", "123456789.00", "f"),
        ("o2", None, "bad", "p" * 51, "x", "-2.50", "f"),
    ]
    folder = write_tables(spark, scratch, {"raw_orders": raw(spark, rows)})
    got = {(r.rule, r.column_name): r.failures for r in orders.orders_constraint_check(spark, folder).collect()}
    assert got[("unique", "order_id")] == 1
    assert got[("decimal_10_2", "unit_price")] == 2
    assert got[("not_null", "customer_id")] == 1 and got[("not_null", "order_date")] == 1
    assert got[("not_null", "quantity")] == 1 and got[("not_null", "unit_price")] == 2
    assert got[("max_length_50", "product_id")] == 1 and got[("not_null", "order_id")] == 0


def test_absent_keys_keeps_unseen_and_null_keys_and_duplicates(spark):
    from lakeledger.sources.sinks import absent_keys

    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, v int")
    stored = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    got = sorted(((r.k, r.v) for r in absent_keys(rows, stored, ["k"]).collect()), key=lambda t: (t[0] or "", t[1]))
    assert got == [(None, 4), ("b", 2), ("b", 3)]
