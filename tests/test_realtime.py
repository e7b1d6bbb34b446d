import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from lakeledger.operators.anomalies import decompose
from lakeledger.operators.realtime import anomaly_history, live_sales, running_revenue, tukey_outliers
from lakeledger.plans import lake, realtime
from tests.conftest import tables
from tests.frames import spark_rows
from tests.helpers import EVENT_SCHEMA

T = dt.datetime


def event(eid, at, amount="1.00", store="S1"):
    return (eid, "t", store, "NORTH", "p", "name", 1, Decimal(amount), Decimal(amount), "GBP", "cash", "c", at, at)


def test_trailing_window_is_open_at_start_and_closed_at_as_of(spark):
    rows = [event(str(i), t) for i, t in enumerate([T(2024, 1, 1, 11, 55), T(2024, 1, 1, 11, 55, 1), T(2024, 1, 1, 12), T(2024, 1, 1, 12, 0, 1)])]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    r = live_sales(df, T(2024, 1, 1, 12), dt.timedelta(minutes=5)).first()
    assert (r.total_revenue, r.transaction_count, r.unique_stores) == (2, 2, 1)
    empty = live_sales(df, T(2024, 1, 2), dt.timedelta(minutes=5)).first()
    assert (empty.total_revenue, empty.transaction_count, empty.unique_stores) == (0, 0, 0)


def series(spark, values):
    rows = [("S", i, T(2024, 1, 1, 0, i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store_id string, bin int, bin_start timestamp, revenue double")


def test_tukey_fences_flag_spikes_and_dips_but_not_flat_series(spark):
    for values, expected in (([10] * 29 + [500], [1]), ([10] * 29 + [0], [-1]), ([10] * 30, [])):
        flagged = tukey_outliers(series(spark, values), "store_id", "revenue").where(F.col("anomaly") != 0)
        assert [r.anomaly for r in flagged.collect()] == expected
        _, _, flags, _ = decompose(np.array(values, dtype=float))
        assert [int(f) for f in flags if f != 0] == expected


def exact_flags(values):
    """Flags of one series by fractions; the mean moves values and fences alike."""
    ordered = sorted(map(Fraction, values))
    low = ordered[2] + Fraction(9, 10) * (ordered[3] - ordered[2])
    high = ordered[26] + Fraction(1, 10) * (ordered[27] - ordered[26])
    spread = Fraction(3, 2) * (high - low)
    return [1 if v > high + spread else -1 if v < low - spread else 0 for v in map(Fraction, values)]


def test_anomaly_history_of_every_half_hour(spark):
    pick = random.Random(5)
    series = {
        (T(2024, 1, 1, 10), "flat"): [7] * 30,
        # the fences are 10 and 11, the highest value lies on its fence of 12.5 and the last one above
        (T(2024, 1, 1, 10, 30), "fence"): [10] * 15 + [11] * 13 + [Decimal("12.5")] + [Decimal("12.51")],
        (T(2024, 1, 1, 23, 30), "dip"): [50] * 29 + [-1],
    }
    for n in range(20):
        series[T(2024, 1, 2, n), "random"] = [Decimal(pick.choice([1, 20, 25, 30, 400])) / 100 * pick.randint(0, 5) for _ in range(30)]
    rows = [event("e", start + dt.timedelta(minutes=i, microseconds=pick.randint(0, 59_999_999)), v, store) for (start, store), values in series.items() for i, v in enumerate(values)]
    rows += [event("none", T(2024, 1, 1, 10), 5, None), event("one", T(2024, 1, 3, 0, 59, 59), 3, "single")]
    series[T(2024, 1, 3, 0, 30), "single"] = [0] * 29 + [3]
    got = {(r.window_start, r.store_id): r for r in anomaly_history(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got.keys() == series.keys()
    for (start, store), values in series.items():
        row = got[start, store]
        assert row.revenues == values and row.anomalies == exact_flags(values), (start, store)
        assert row.bin_starts == [start + dt.timedelta(minutes=i) for i in range(30)]
    assert got[T(2024, 1, 1, 10, 30), "fence"].anomalies == [0] * 29 + [1]
    assert sum(got[T(2024, 1, 1, 10), "flat"].anomalies) == 0


def test_running_revenue_fills_empty_bins(spark):
    df = spark.createDataFrame([event("1", T(2024, 1, 1, 0, 5), "10.00"), event("2", T(2024, 1, 1, 0, 40), "5.00")], EVENT_SCHEMA)
    got = [r.cumulative_revenue for r in running_revenue(df, T(2024, 1, 1, 0, 50)).collect()]
    assert got == [10.0, 10.0, 15.0, 15.0]


def test_estimates_stay_within_their_error_bounds(spark):
    data = tables("sf0.01")
    exact = realtime.live_sales_5m(spark, data).first()
    approx = realtime.live_sales_5m_approx(spark, data).first()
    assert abs(exact.unique_stores - approx.unique_stores) <= max(1, 0.05 * exact.unique_stores)
    silver = lake.silver_transform(spark, data).where(F.col("txn_date").isNotNull())
    truth = silver.groupBy("txn_date").agg(F.countDistinct("customer_id").alias("n"))
    est = lake.daily_unique_customers_approx(spark, data).join(truth, "txn_date")
    for r in est.collect():
        assert abs(r.approx_customers - r.n) <= (2 if r.n < 40 else 0.05 * r.n)


def test_time_window_filters_reach_the_scan(spark):
    plan = realtime.live_sales_5m(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ingestion_time), GreaterThan(ingestion_time" in plan


def test_array_series_round_trip(spark):
    from lakeledger.operators.realtime import expand_series, series_arrays

    long = series(spark, [3, 1, 2])
    arrays = series_arrays(long, "store_id", "bin", ["bin_start", "revenue"])
    assert arrays.first().revenue == [3.0, 1.0, 2.0]
    back = expand_series(arrays, "store_id", ["bin", "bin_start", "revenue"])
    assert sorted(spark_rows(back)) == sorted(spark_rows(long))
