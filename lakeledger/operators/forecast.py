"""Monthly revenue forecasts from a store's level and the company's seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.measures import line_revenue
from lakeledger.session import reuse


def seasonal_shares(monthly: DataFrame) -> list[float]:
    """Share of a year's revenue that falls 11, 10, ... 0 months before the end of the history.

    The mean over all whole years back from the end in which every month has sales;
    equal shares when there is no such year.
    """
    months = monthly.groupBy("back").agg(F.sum("revenue").alias("revenue")).collect()  # a row per month of the history
    by_month = {row.back: float(row.revenue or 0) for row in months}
    years = [[by_month.get(12 * year + back) for back in range(11, -1, -1)] for year in range(max(by_month, default=0) // 12 + 1)]
    whole = [year for year in years if None not in year and min(year) > 0]
    return [sum(year[i] / sum(year) for year in whole) / len(whole) if whole else 1 / 12 for i in range(12)]


def forecast_revenue(lines: DataFrame, train_end: dt.date) -> DataFrame:
    """Expected revenue of every store for the 12 months after ``train_end``, a month's last day.

    A store's level is its revenue of the last 12 months; for a store that opened within
    them, what these months would have brought at the seasonal shares. The level is spread
    over the coming months by the same shares, which all stores give together, as a single
    store's months are too noisy. There is no trend: past growth does not last.
    """
    back = (train_end.year * 12 + train_end.month) - (F.year("sale_date") * 12 + F.month("sale_date"))
    monthly = reuse(lines.where(F.col("sale_date") <= F.lit(train_end)).groupBy("store_id", back.alias("back")).agg(F.sum(line_revenue()).alias("revenue")))
    shares = seasonal_shares(monthly)
    covered = F.array(*(F.lit(sum(shares[11 - months :])) for months in range(12)))  # by the last months, one at least
    stores = monthly.groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(F.col("back") < 12, F.col("revenue"))), F.lit(0)).cast("double").alias("revenue"), F.max("back").alias("oldest")
    )
    level = F.col("revenue") / F.get(covered, F.least("oldest", F.lit(11)))
    ahead = F.explode(F.array(*(F.struct(F.lit(i + 1).alias("ahead"), F.lit(share).alias("share")) for i, share in enumerate(shares))))
    month = F.date_format(F.add_months(F.lit(train_end.replace(day=1)), F.col("month.ahead")), "yyyy-MM")
    return stores.select("store_id", level.alias("level"), ahead.alias("month")).select(
        "store_id", month.alias("year_month"), (F.col("level") * F.col("month.share")).alias("forecast")
    )
