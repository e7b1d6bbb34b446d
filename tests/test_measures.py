import datetime as dt
from calendar import monthrange
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeledger.functions import kpi_status, parse_order_timestamp, ratio
from lakeledger.operators.measures import (
    customer_kpis,
    growth,
    month_grid,
    monthly_store_revenue,
    period_measures,
    period_revenue,
)
from lakeledger.operators.security import AccessConflict
from lakeledger.plans import bi
from tests.conftest import tables
from tests.frames import assert_same_rows, spark_rows
from tests.helpers import SALES_SCHEMA, write_tables

D = dt.date


def line(tid, day, qty=1, price="1.00", cust="a", store="S1", product="P1", line_no=1, profit="0.00"):
    return (tid, line_no, cust, day, store, product, qty, Decimal(price), Decimal(profit))


def test_period_to_date_and_rolling_sums(spark):
    lines = spark.createDataFrame(
        [line("1", D(2024, 1, 31), 100), line("2", D(2024, 2, 29), 200), line("3", D(2024, 3, 31), 300),
         line("4", D(2024, 4, 30), 400)],
        SALES_SCHEMA,
    )
    monthly = monthly_store_revenue(lines)
    grid = month_grid(spark, "2024-01", "2025-02").crossJoin(spark.createDataFrame([("S1",)], "store_id string"))
    p = {r.year_month: r for r in period_measures(monthly, grid, ["store_id"]).collect()}
    april = p["2024-04"]
    assert (april.revenue_ytd, april.revenue_mtd, april.revenue_qtd, april.revenue_3m) == (1000, 400, 400, 900)
    assert p["2025-02"].revenue_ly == 200 and p["2025-02"].revenue is None
    assert p["2024-06"].revenue_3m == 400 and p["2024-08"].revenue_3m is None


@pytest.mark.parametrize("grain", ["day", "week", "month", "quarter", "year"])
def test_revenue_of_any_period_adds_up_its_days(spark, grain):
    sales = {(None, D(2022, 12, 30)): 3, (None, D(2023, 1, 1)): 5, (None, D(2023, 12, 31)): 7, ("N", D(2024, 2, 29)): 11,
             ("N", D(2023, 3, 1)): 13, ("N", D(2024, 1, 2)): 17, ("N", D(2023, 11, 30)): 19, ("N", D(2025, 2, 28)): 23}
    first, last = D(2024, 1, 1), D(2025, 3, 5)
    daily = spark.createDataFrame([(k, d, Decimal(v)) for (k, d), v in sales.items()] * 2, "region string, day date, revenue decimal(12,2)")

    def start(day, unit):
        return {
            "day": day, "week": day - dt.timedelta(days=day.weekday()), "month": day.replace(day=1),
            "quarter": D(day.year, (day.month - 1) // 3 * 3 + 1, 1), "year": D(day.year, 1, 1),
        }[unit]

    def total(region, low, high):
        found = [2 * v for (k, d), v in sales.items() if k == region and low <= d <= high]
        return sum(found) if found else None

    def months_before(day, months):
        month = day.year * 12 + day.month - 1 - months
        return D(month // 12, month % 12 + 1, min(day.day, monthrange(month // 12, month % 12 + 1)[1]))

    def recent(day):
        """Three whole months, or those up to a day inside a month."""
        if (day + dt.timedelta(days=1)).day == 1:
            return months_before(day.replace(day=1), 2)
        return months_before(day, 3) + dt.timedelta(days=1)

    expected = {}
    for region in (None, "N"):
        for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
            low = start(day, grain)
            expected[region, low] = (
                day, total(region, low, day), *(total(region, start(day, unit), day) for unit in ("year", "quarter", "month")),
                total(region, recent(day), day), total(region, months_before(low, 12), months_before(day, 12)),
            )
    got = period_revenue(daily, ["region"], [grain], first, last).drop("grain").collect()
    assert {(r.region, r.period_start): tuple(r[2:]) for r in got} == expected
    assert len(got) == len(expected)


def test_time_measures_by_level(spark, scratch):
    """Sales before the calendar do not count; its first week began before it."""
    sales = [
        ("1", D(2021, 12, 31), 1, "s1", "p1"), ("2", D(2022, 1, 1), 2, "s1", "p1"), ("3", D(2023, 2, 28), 4, "s1", "p2"),
        ("4", D(2024, 2, 29), 8, "s9", "p1"), ("5", D(2024, 2, 29), 16, "s1", "p9"), ("6", D(2025, 1, 1), 32, "s1", "p1"),
    ]
    lines = [line(txn, day, amount, store=store, product=product) for txn, day, amount, store, product in sales]
    folder = write_tables(spark, scratch, {
        "sales_fact": spark.createDataFrame(lines, SALES_SCHEMA),
        "store_directory": spark.createDataFrame([("s1", "N"), ("s2", "S")], "store_id string, region string"),
        "product_catalog": spark.createDataFrame([("p1", "toys"), ("p2", "food")], "product_id string, category string"),
    })
    got = {(r.grain, r.period_start, r.level, r.region, r.category): r for r in bi.revenue_time_measures(spark, folder).collect()}
    assert len(got) == (1096 + 158 + 36 + 12 + 3) * (1 + 2 + 3 + 4)
    week = got["week", D(2021, 12, 27), "total", None, None]
    assert (week.revenue, week.revenue_ytd, week.revenue_ly) == (2, 2, None)
    leap = got["day", D(2024, 2, 29), "total", None, None]
    assert (leap.revenue, leap.revenue_ly, leap.revenue_3m, leap.yoy_pct) == (24, 4, 24, 5.0)
    assert got["month", D(2024, 2, 1), "region_category", None, "toys"].revenue == 8
    assert got["quarter", D(2024, 1, 1), "category", None, None].revenue == 16
    assert got["year", D(2024, 1, 1), "region", "N", None].revenue_ly == 4
    assert got["month", D(2024, 1, 1), "total", None, None].revenue is None
    assert ("year", D(2024, 1, 1), "region", "S", None) not in got


def test_growth_and_kpi_labels(spark):
    cases = [(110, 100), (100, 100), (95, 100), (None, 100), (50, None), (5, 0)]
    df = spark.createDataFrame(cases, "cur int, prior int")
    got = [(r.g, r.k) for r in df.select(growth(F.col("cur"), F.col("prior")).alias("g"), kpi_status(growth(F.col("cur"), F.col("prior"))).alias("k")).collect()]
    assert got == [
        (pytest.approx(0.10), "↑ Strong"), (0.0, "↑ Positive"), (pytest.approx(-0.05), "↓ Slight Decline"),
        (-1.0, "↓ Decline"), (None, "↑ Positive"), (None, "↑ Positive"),
    ]


def test_active_customers_count_the_guest_once_and_repeat_rate(spark):
    lines = spark.createDataFrame(
        [line("t1", D(2024, 1, 1), cust="a"), line("t2", D(2024, 1, 2), cust="a"),
         line("t3", D(2024, 1, 3), cust="b", line_no=1), line("t3", D(2024, 1, 3), cust="b", line_no=2),
         line("t4", D(2024, 1, 4), cust=None)],
        SALES_SCHEMA,
    ).withColumn("year_month", F.lit("2024-01"))
    r = customer_kpis(lines, ["year_month"]).first()
    assert (r.active_customers, r.repeat_customers) == (3, 1)
    assert r.repeat_purchase_rate == pytest.approx(1 / 3)


def test_dense_rank_over_all_names_and_top_n_ties(spark, scratch):
    sales = spark.createDataFrame(
        [line("1", D(2024, 5, 1), 100, product="A"), line("2", D(2024, 5, 1), 100, product="B"),
         line("3", D(2024, 5, 1), 50, product="C")],
        SALES_SCHEMA,
    )
    catalog = spark.createDataFrame(
        [("A", "alpha", "x", "b", Decimal("1")), ("B", "beta", "x", "b", Decimal("1")), ("C", "gamma", "x", "b", Decimal("1")),
         ("D", "delta", "x", "b", Decimal("1"))],
        "product_id string, product_name string, category string, brand string, list_price decimal(10,2)",
    )
    folder = write_tables(spark, scratch, {"sales_fact": sales, "product_catalog": catalog})
    got = {(r.product_name): (r.revenue_rank, r.top_n_flag) for r in bi.product_rank_by_year(spark, folder, 2024, 2024, n=2).collect()}
    assert got == {"alpha": (1, 1), "beta": (1, 1), "gamma": (2, 1), "delta": (3, 0)}


def _security_folder(spark, scratch):
    sales = spark.createDataFrame(
        [line("1", D(2024, 1, 1), store="N1"), line("2", D(2024, 1, 1), store="S1"), line("3", D(2024, 1, 1), store="E1")],
        SALES_SCHEMA,
    )
    stores = spark.createDataFrame(
        [("N1", "n", "NORTH", None, D(2020, 1, 1), None, "m"), ("S1", "s", "SOUTH", None, D(2020, 1, 1), None, "m"),
         ("E1", "e", "EAST", None, D(2020, 1, 1), None, "m")],
        "store_id string, store_name string, region string, city string, opened_on date, closed_on date, manager_email string",
    )
    # Made-up grants for the test.
    grants = spark.createDataFrame(
        [("rm@x", "NORTH", "RegionalManager", None), ("boss@x", "ALL", "Executive", None),
         ("wide@x", "ALL", "RegionalManager", None), ("two@x", "EAST", "RegionalManager", None),
         ("two@x", "SOUTH", "RegionalManager", None), (" RM@X ", "NORTH", "RegionalManager", None)],
        "email string, region string, role string, store_id string",
    )
    return write_tables(spark, scratch, {"sales_fact": sales, "store_directory": stores, "access_grants": grants})


def test_row_level_roles(spark, scratch):
    folder = _security_folder(spark, scratch)
    assert [r.store_id for r in bi.rls_regional_manager(spark, folder, "rm@x").collect()] == ["N1"]
    assert bi.rls_executive(spark, folder, "boss@x").count() == 3
    assert bi.rls_executive(spark, folder, "rm@x").count() == 0
    assert bi.rls_regional_manager(spark, folder, "nobody@x").count() == 0
    assert bi.rls_regional_manager(spark, folder, "wide@x").count() == 0
    with pytest.raises(AccessConflict):
        bi.rls_regional_manager(spark, folder, "two@x")
    audit = {r.email: (r.visible_stores, r.status) for r in bi.rls_visibility(spark, folder).collect()}
    assert audit == {"rm@x": (1, "OK"), "boss@x": (3, "OK"), "wide@x": (0, "NO_ACCESS"), "two@x": (0, "CONFLICT")}
    assert bi.secured_executive_summary(spark, folder, "two@x").count() == 0


def test_a_range_that_starts_in_june_has_the_figures_of_the_whole_year(spark):
    data = tables("sf0.01")
    for job in (bi.revenue_period_to_date, bi.revenue_yoy_kpi, bi.sales_trends):
        late = spark_rows(job(spark, data, "2023-06", "2023-12"))
        whole = job(spark, data, "2022-01", "2023-12").where("year_month >= '2023-06'")
        assert_same_rows(late, spark_rows(whole))


def test_ratio_of_blanks_is_blank(spark):
    rows = spark.createDataFrame([(None, None), (None, 0.0), (1.0, None), (1.0, 0.0), (1.0, 2.0)], "a double, b double")
    assert [r[0] for r in rows.select(ratio(F.col("a"), F.col("b"), 9.0)).collect()] == [None, 9.0, 9.0, 9.0, 0.5]


def test_order_dates_take_fractions_on_request(spark):
    texts = spark.createDataFrame([("2024-01-02 03:04:05.678",), ("2024-01-02 03:04:05",), ("2024-01-02",)], "t string")
    assert [r[0] is None for r in texts.select(parse_order_timestamp("t")).collect()] == [True, False, False]
    assert [r[0] is None for r in texts.select(parse_order_timestamp("t", fractions=True)).collect()] == [False] * 3
