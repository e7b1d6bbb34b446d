"""Customer, basket, account and forecast jobs on small made-up rows, worked out by hand."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeledger.functions import parse_order_timestamp
from lakeledger.operators.baskets import product_pairs
from lakeledger.operators.customers import churned_customers, retention_cohorts, rfm_scores
from lakeledger.operators.forecast import forecast_revenue
from lakeledger.operators.loads import LoadPaths, load_once
from lakeledger.operators.orders import ORDERS
from lakeledger.operators.restatements import revenue_restatements
from lakeledger.plans import bi, orders
from lakeledger.sources import read_table
from tests.conftest import tables
from tests.helpers import BRONZE_SCHEMA, RAW_ORDERS_SCHEMA, SALES_SCHEMA, bronze_row, ts


def sale(transaction, product="P1", quantity=1, price="10.00", day=dt.date(2023, 1, 5), customer="C1", store="S1", line=1):
    return (transaction, line, customer, day, store, product, quantity, Decimal(price), Decimal(0))


def test_scores_share_ties_and_rank_unknown_dates_last(spark):
    silver = spark.createDataFrame(
        [("a", dt.date(2024, 1, 9), 5.0), ("b", dt.date(2024, 1, 9), 5.0), ("c", None, 0.1), ("c", None, 0.2), ("d", dt.date(2024, 1, 1), 0.3), ("e", dt.date(2024, 1, 2), 9.0), (None, dt.date(2024, 1, 10), 1.0)],
        "customer_id string, txn_date date, total_amount double",
    )
    rows = {r.customer_id: tuple(r)[1:] for r in rfm_scores(silver).collect()}
    assert rows == {
        "a": (1, 1, Decimal("5.00"), 4, 1, 3), "b": (1, 1, Decimal("5.00"), 4, 1, 3), "c": (None, 2, Decimal("0.30"), 1, 5, 1),
        "d": (9, 1, Decimal("0.30"), 2, 1, 1), "e": (8, 1, Decimal("9.00"), 3, 1, 5),
    }
    assert rfm_scores(silver.limit(0)).collect() == []


def test_cohorts_have_quiet_months(spark):
    lines = spark.createDataFrame([
        sale("1", day=dt.date(2023, 11, 5)), sale("2", day=dt.date(2024, 2, 5), quantity=-1), sale("3", customer="C2", day=dt.date(2023, 11, 30)),
        sale("4", customer="C3", day=dt.date(2024, 1, 1)), sale("5", customer=None, day=dt.date(2024, 5, 1)),
    ], SALES_SCHEMA)
    rows = sorted(tuple(r) for r in retention_cohorts(lines).collect())
    assert rows == [
        ("2023-11", 0, 2, 2, 1.0, Decimal("20.00")), ("2023-11", 1, 2, 0, 0.0, None), ("2023-11", 2, 2, 0, 0.0, None),
        ("2023-11", 3, 2, 1, 0.5, Decimal("-10.00")), ("2024-01", 0, 1, 1, 1.0, Decimal("10.00")), ("2024-01", 1, 1, 0, 0.0, None),
    ]
    assert retention_cohorts(lines.limit(0)).collect() == []


def test_customers_who_return_can_leave_again(spark):
    snapshots = spark.createDataFrame(
        [(1, ts(2024, 1, 1), "a", "old"), (1, ts(2024, 1, 2), "a", "new"), (3, ts(2024, 1, 1), "b", None), (4, ts(2024, 1, 1), "a", "x"), (7, ts(2024, 1, 1), "b", "y")],
        "snapshot_no int, extracted_at timestamp, customer_id string, segment string",
    )
    lines = spark.createDataFrame([sale("1", customer="a", quantity=3), sale("2", customer="a", quantity=-1)], SALES_SCHEMA)
    rows = sorted(tuple(r) for r in churned_customers(snapshots, lines).collect())
    assert rows == [("a", 1, 3, "new", Decimal("20.00")), ("a", 4, 7, "x", Decimal("20.00")), ("b", 3, 4, None, None)]


def test_pairs_of_products(spark):
    bought = [("1", "A"), ("1", "B"), ("1", "A"), ("2", "B"), ("2", "A"), ("2", "C"), ("3", "A"), ("4", "D")]
    lines = spark.createDataFrame([*(sale(t, p, line=i) for i, (t, p) in enumerate(bought)), sale("4", "A", quantity=-1), sale("5", "B", quantity=-1)], SALES_SCHEMA)
    rows = sorted(tuple(r) for r in product_pairs(lines).collect())
    assert rows == [("A", "B", 2, 3, 2, 2 / 3, 1.0, 8 / 6), ("A", "C", 1, 3, 1, 1 / 3, 1.0, 4 / 3), ("B", "C", 1, 2, 1, 0.5, 1.0, 2.0)]
    assert product_pairs(lines.limit(0)).collect() == []


def test_a_correction_that_moves_a_sale_restates_both_days(spark):
    first, second = ts(2024, 1, 1), ts(2024, 1, 2)
    rows = spark.createDataFrame([
        bronze_row("t1", date=first), bronze_row("t2", qty=2, date=first), bronze_row("t1", date=second, landed=ts(2024, 1, 5)),
        bronze_row("t2", qty=2, date=first, landed=ts(2024, 1, 6)), bronze_row("t3", qty=0, date=first, landed=ts(2024, 1, 7)),
    ], BRONZE_SCHEMA)
    assert sorted(tuple(r) for r in revenue_restatements(rows).collect()) == [
        (first.date(), first.date(), 2, Decimal("15.00"), Decimal("15.00")),
        (first.date(), dt.date(2024, 1, 5), 1, Decimal("10.00"), Decimal("-5.00")),
        (second.date(), dt.date(2024, 1, 5), 1, Decimal("5.00"), Decimal("5.00")),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_years_months(spark, folder):
    lines = read_table(spark, tables(folder), "sales_fact")
    monthly = lines.groupBy("store_id", F.date_format("sale_date", "yyyy-MM").alias("m")).agg(F.sum(F.expr("quantity * unit_price")).cast("double").alias("r"))
    actual = {(r.store_id, r.m): r.r for r in monthly.collect()}
    forecast = {(r.store_id, r.year_month): r.forecast for r in bi.store_revenue_forecast(spark, tables(folder)).collect()}
    assert len(forecast) == 12 * len({store for store, m in actual if m < "2024"})
    missed = sum(abs(value - actual.get(key, 0)) for key, value in forecast.items())
    assert missed < sum(abs(actual.get((store, m.replace("2024", "2023")), 0) - actual.get((store, m), 0)) for store, m in forecast)


def test_forecast_of_new_and_closed_stores(spark):
    days = [dt.date(year, month, 3) for year in (2022, 2023) for month in range(1, 13)]
    lines = [sale("1", day=day, quantity=day.month) for day in days] + [sale("2", day=days[0], store="closed"), sale("3", day=dt.date(2024, 1, 1), store="later")]
    new = [sale("4", day=day, quantity=day.month, store="new") for day in days[-3:]]
    rows = forecast_revenue(spark.createDataFrame(lines + new, SALES_SCHEMA), dt.date(2023, 12, 31)).collect()
    found = {(r.store_id, r.year_month): r.forecast for r in rows}
    assert len(found) == 36 and {value for (store, _), value in found.items() if store == "closed"} == {0.0}
    assert sum(v for (store, _), v in found.items() if store == "S1") == pytest.approx(780)
    assert found["new", "2024-12"] == pytest.approx(found["S1", "2024-12"], rel=0.25)
    assert forecast_revenue(spark.createDataFrame(lines, SALES_SCHEMA), dt.date(2021, 12, 31)).collect() == []


def test_rejects_are_replayed_after_a_rule_was_corrected(spark, scratch):
    raw = spark.createDataFrame([
        ("1", "C", "2024-01-05 10:00:00", "P", "1", "2.00", "f1"), ("1", "C", "2024-01-01 10:00:00.5", "P", "9", "2.00", "f1"),
        ("2", ' "é\t', "2024-01-02 10:00:00.25", "P\\", " 3", "2.00", "f1"), ("3", "C", "soon", "P", "1", "2.00", "f2"), ("4", None, None, "P", "1", "2.00", "f2"),
    ], RAW_ORDERS_SCHEMA)
    paths = LoadPaths.under(scratch, "orders_cleansed")
    strict = replace(ORDERS, rules={**ORDERS.rules, "bad_date": lambda df: parse_order_timestamp("order_date").isNull()})
    load_once(spark, strict, raw, paths, ts(2025, 1, 1))
    logged = spark.read.parquet(paths.error_log).count()
    for _ in range(2):  # the second replay adds nothing
        rows = {r.order_id: r for r in orders.replay_order_rejects(spark, scratch, ts(2025, 1, 2)).collect()}
        assert set(rows) == {"1", "2"} and (logged, spark.read.parquet(paths.error_log).count()) == (4, 4)
        assert (rows["1"].quantity, rows["1"].etl_loaded_at) == (1, ts(2025, 1, 1))
        assert (rows["2"].customer_id, rows["2"].product_id, rows["2"].quantity) == (' "é\t', "P\\", 3)
        assert rows["2"].order_date == ts(2024, 1, 2, 10, 0, 0, 250000) and rows["2"].etl_loaded_at == ts(2025, 1, 2)
        marks = spark.read.parquet(paths.control).agg(F.max("last_load")).first()[0]
        assert marks == ts(2024, 1, 5, 10)
