"""Live sales queries over the point-of-sale event table (``pos_events``).

Each takes ``as_of``, the moment the dashboard is evaluated, so results are
reproducible; defaults evaluate the table's last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.anomalies import flag_series
from lakeledger.operators.realtime import (
    anomaly_history,
    basket_mix,
    hourly_profile,
    late_events,
    live_sales,
    minute_series,
    per_minute_counts,
    running_revenue,
    store_revenue,
    top_products,
    tukey_outliers,
)
from lakeledger.plans.common import start, table

AS_OF = dt.datetime(2024, 6, 16, 18, 30, 30)
FIVE_MINUTES = dt.timedelta(minutes=5)
FIFTEEN_MINUTES = dt.timedelta(minutes=15)
ONE_HOUR = dt.timedelta(hours=1)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(start(spark), tables_dir, "pos_events")


def live_sales_5m(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Revenue, event count and exact distinct stores over the last five minutes."""
    return live_sales(_events(spark, tables_dir), as_of, FIVE_MINUTES)


def live_sales_5m_approx(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """As ``live_sales_5m`` with a HyperLogLog++ estimate of distinct stores."""
    return live_sales(_events(spark, tables_dir), as_of, FIVE_MINUTES, approx=True)


def store_revenue_1h(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Revenue and event count per store and region over the last hour."""
    return store_revenue(_events(spark, tables_dir), as_of, ONE_HOUR)


def store_minute_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per-store revenue in thirty one-minute bins ending at ``as_of``, zero-filled."""
    return minute_series(_events(spark, tables_dir), as_of).select("store_id", "bin_start", "revenue")


def revenue_outlier_bins(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, k: float = 1.5
) -> DataFrame:
    """Minute bins whose revenue lies outside Tukey-style fences of the
    store's own 30-minute series (spikes +1, dips -1)."""
    series = minute_series(_events(spark, tables_dir), as_of)
    flagged = tukey_outliers(series, "store_id", "revenue", k)
    return flagged.where(F.col("anomaly") != 0).select("store_id", "bin_start", "revenue", "anomaly")


def revenue_anomalies_30m(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, threshold: float = 1.5
) -> DataFrame:
    """Per-store spikes and dips over the last 30 minutes from a seasonal
    decomposition of each store's minute series (threshold 1.5)."""
    return flag_series(minute_series(_events(spark, tables_dir), as_of), threshold)


def top_products_1h(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, n: int = 10) -> DataFrame:
    """The ten products with the highest revenue over the last hour."""
    return top_products(_events(spark, tables_dir), as_of, ONE_HOUR, n)


def running_revenue_today(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Cumulative revenue of ``as_of``'s day in 15-minute bins from midnight."""
    return running_revenue(_events(spark, tables_dir), as_of)


def transactions_per_minute(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Events per clock minute over the last 15 minutes, in time order."""
    return per_minute_counts(_events(spark, tables_dir), as_of, FIFTEEN_MINUTES)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and hour, events ingested more than ten minutes after they
    happened: what an event-time watermark of ten minutes would drop."""
    return late_events(_events(spark, tables_dir))


def basket_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and day: baskets, revenue and basket share by basket-size band."""
    return basket_mix(_events(spark, tables_dir))


def store_anomaly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store's minute series and its spikes and dips, for each half-hour of the event history."""
    return anomaly_history(_events(spark, tables_dir))


def store_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and revenue of every store by weekday and hour of the sale, for staffing."""
    return hourly_profile(_events(spark, tables_dir))


__all__ = [
    "store_hourly_profile",
    "store_anomaly_history",
    "basket_mix_daily",
    "late_event_report",
    "live_sales_5m",
    "live_sales_5m_approx",
    "revenue_anomalies_30m",
    "revenue_outlier_bins",
    "running_revenue_today",
    "store_minute_series",
    "store_revenue_1h",
    "top_products_1h",
    "transactions_per_minute",
]
