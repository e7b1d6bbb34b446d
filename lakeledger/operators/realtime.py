"""Live point-of-sale queries over the event table, as of a given time.

Every query uses the ingestion time (when the event reached the store), not
the device's event time, and reads a trailing window ``(as_of - span,
as_of]``; an explicit ``as_of`` makes a query replayable. Window bounds are
timestamp literals, so the filter reaches the Parquet scan as a pushed-down
range predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeledger.functions import ts_literal
from lakeledger.operators.dedup import ASC, first_per_key

TIME = "ingestion_time"
MONEY = "decimal(38,2)"


def trailing_window(events: DataFrame, as_of: dt.datetime, span: dt.timedelta, time_col: str = TIME) -> DataFrame:
    """Rows with ``time_col`` in ``(as_of - span, as_of]``."""
    t = F.col(time_col)
    return events.where((t > ts_literal(as_of - span)) & (t <= ts_literal(as_of)))


def live_sales(events: DataFrame, as_of: dt.datetime, span: dt.timedelta, approx: bool = False) -> DataFrame:
    """One row: revenue (0 when empty), event count and distinct stores."""
    recent = trailing_window(events, as_of, span)
    stores = F.approx_count_distinct("store_id", 0.01) if approx else F.countDistinct("store_id")
    return recent.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
        stores.alias("unique_stores"),
    )


def store_revenue(events: DataFrame, as_of: dt.datetime, span: dt.timedelta) -> DataFrame:
    """Revenue and event count per store and region, highest revenue first."""
    return (
        trailing_window(events, as_of, span)
        .groupBy("store_id", "region")
        .agg(F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("txn_count"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last(), F.col("region").asc_nulls_last())
    )


def top_products(events: DataFrame, as_of: dt.datetime, span: dt.timedelta, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, with units sold.
    Planned as a distributed top-k (``TakeOrderedAndProject``)."""
    return (
        trailing_window(events, as_of, span)
        .groupBy("product_id", "product_name")
        .agg(F.sum("quantity").cast("long").alias("units_sold"), F.sum("amount").cast(MONEY).alias("revenue"))
        .orderBy(
            F.col("revenue").desc_nulls_last(),
            F.col("product_id").asc_nulls_last(),
            F.col("product_name").asc_nulls_last(),
        )
        .limit(n)
    )


def per_minute_counts(events: DataFrame, as_of: dt.datetime, span: dt.timedelta) -> DataFrame:
    """Events per clock minute of the window, in time order; empty minutes absent."""
    return (
        trailing_window(events, as_of, span)
        .groupBy(F.date_trunc("minute", F.col(TIME)).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("tpm"))
        .orderBy("minute_start")
    )


def bin_series(
    events: DataFrame,
    value: Column,
    start: dt.datetime,
    step: dt.timedelta,
    bins: int,
    by: str,
    time_col: str = TIME,
) -> DataFrame:
    """Regular series: per ``by`` key with at least one row in ``[start, start +
    bins * step)``, one row per bin (``bin``, ``bin_start``) with the sum of
    ``value``, 0 for empty bins. Rows exactly at the window's start are not in
    it (the window is open at the start)."""
    step_us = int(step.total_seconds() * 1_000_000)
    start_us = F.unix_micros(ts_literal(start))
    t = F.col(time_col)
    end = start + step * bins
    rows = events.where(
        (t > ts_literal(start)) & (t < ts_literal(end)) & F.col(by).isNotNull()
    ).select(
        by,
        F.floor((F.unix_micros(t) - start_us) / step_us).cast("int").alias("bin"),
        value.alias("_v"),
    )
    sums = rows.groupBy(by, "bin").agg(F.sum("_v").alias("_sum"))
    keys = rows.select(by).distinct()
    grid = keys.select(by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    filled = grid.join(sums, [by, "bin"], "left")
    return filled.select(
        by,
        "bin",
        F.timestamp_micros(start_us + F.col("bin").cast("long") * step_us).alias("bin_start"),
        F.coalesce(F.col("_sum"), F.lit(0)).alias("value"),
    )


def minute_series(events: DataFrame, as_of: dt.datetime, minutes: int = 30) -> DataFrame:
    """Per store: ``minutes`` one-minute revenue bins ending at ``as_of``
    (not clock-aligned), gaps filled with 0."""
    s = bin_series(
        events, F.col("amount"), as_of - dt.timedelta(minutes=minutes), dt.timedelta(minutes=1), minutes, "store_id"
    )
    return s.select("store_id", "bin", "bin_start", F.col("value").cast(MONEY).alias("revenue"))


def tukey_outliers(series: DataFrame, key: str, value: str, k: float = 1.5, lo_q: float = 0.1, hi_q: float = 0.9) -> DataFrame:
    """Series points flagged +1 above ``hi + k (hi - lo)`` and -1 below
    ``lo - k (hi - lo)``, where ``lo``/``hi`` are interpolated percentiles of the
    residuals from the key's mean. A flat series flags nothing.

    Each key's series is a fixed, short number of points, so the per-key
    window holds a bounded number of rows however hot the key is.
    """
    whole = Window.partitionBy(key)
    resid = series.withColumn("_r", F.col(value).cast("double") - F.avg(F.col(value).cast("double")).over(whole))
    fenced = resid.withColumn("_lo", F.percentile("_r", lo_q).over(whole)).withColumn(
        "_hi", F.percentile("_r", hi_q).over(whole)
    )
    spread = F.col("_hi") - F.col("_lo")
    flag = (
        F.when(F.col("_r") > F.col("_hi") + k * spread, 1)
        .when(F.col("_r") < F.col("_lo") - k * spread, -1)
        .otherwise(0)
    )
    return fenced.withColumn("anomaly", flag).drop("_r", "_lo", "_hi")


def anomaly_history(events: DataFrame, minutes: int = 30, k: int = 3) -> DataFrame:
    """Minute series and anomaly flags of every store with events, for each window of
    ``minutes`` clock minutes of ingestion time, as arrays.

    Flags follow ``tukey_outliers`` with fences ``k / 2`` spreads beyond the 10th and 90th
    percentiles. The mean moves values and fences alike, so both are compared as they are,
    in exact decimals scaled by 10 (twice more for the fences). Each minute is summed where
    its events lie; a window is then one row, and nothing is sorted by store.
    """
    start = F.window(TIME, f"{minutes} minutes")["start"]
    minute = F.floor((F.unix_micros(TIME) - F.unix_micros("window_start")) / 60_000_000).cast("int")
    known = events.where(F.col("store_id").isNotNull() & F.col(TIME).isNotNull()).withColumn("window_start", start)
    sums = known.groupBy("window_start", "store_id", minute.alias("minute")).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    stores = sums.groupBy("window_start", "store_id").agg(F.map_from_entries(F.collect_list(F.struct("minute", "revenue"))).alias("known"))
    every = F.sequence(F.lit(0), F.lit(minutes - 1))
    zero = F.lit(0).cast("decimal(28,2)")
    series = stores.select(
        "window_start", "store_id",
        F.transform(every, lambda i: F.timestamp_micros(F.unix_micros("window_start") + i.cast("long") * 60_000_000)).alias("bin_starts"),
        F.transform(every, lambda i: F.coalesce(F.try_element_at("known", i), zero)).alias("revenues"),
    ).withColumn("sorted", F.sort_array("revenues"))

    def tenfold(tenths: int) -> Column:
        """Ten times the percentile at that many tenths, between the two values around it."""
        at, rest = divmod(tenths * (minutes - 1), 10)
        return F.get("sorted", F.lit(at)) * (10 - rest) + (F.get("sorted", F.lit(at + 1)) * rest if rest else 0)

    fenced = series.withColumns({"low": tenfold(1), "high": tenfold(9)})
    spread = (F.col("high") - F.col("low")) * k
    fenced = fenced.withColumns({"least": F.col("low") * 2 - spread, "most": F.col("high") * 2 + spread})
    flags = F.transform("revenues", lambda v: F.when(v * 20 > F.col("most"), 1).when(v * 20 < F.col("least"), -1).otherwise(0))
    return fenced.select("window_start", "store_id", "bin_starts", F.col("revenues").cast(f"array<{MONEY}>").alias("revenues"), flags.alias("anomalies"))


def running_revenue(events: DataFrame, as_of: dt.datetime, step: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Cumulative revenue of ``as_of``'s UTC day in ``step`` bins from midnight,
    one row per bin that starts before ``as_of``; events at or after ``as_of``
    never count."""
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day)
    step_us = int(step.total_seconds() * 1_000_000)
    elapsed_us = int((as_of - midnight).total_seconds() * 1_000_000)
    bins = max(0, -(-elapsed_us // step_us))
    if bins == 0:
        return events.sparkSession.createDataFrame([], "bin_start timestamp, cumulative_revenue double")
    t = F.col(TIME)
    start_us = F.unix_micros(ts_literal(midnight))
    day = events.where((t >= ts_literal(midnight)) & (t < ts_literal(as_of))).select(
        F.floor((F.unix_micros(t) - start_us) / step_us).cast("int").alias("bin"), "amount"
    )
    sums = day.groupBy("bin").agg(F.sum("amount").alias("_sum"))
    grid = events.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    # One row per bin of a single day (at most 96 at 15 minutes): a bounded ordered pass.
    running = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(sums, "bin", "left")
        .select(
            F.timestamp_micros(start_us + F.col("bin").cast("long") * step_us).alias("bin_start"),
            F.sum(F.coalesce(F.col("_sum"), F.lit(0))).over(running).cast("double").alias("cumulative_revenue"),
            "bin",
        )
        .orderBy("bin")
        .drop("bin")
    )


def late_events(events: DataFrame, threshold: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Per store and ingestion hour: events ingested more than ``threshold``
    after they happened, and the largest lag in whole seconds."""
    lag_us = F.unix_micros(F.col(TIME)) - F.unix_micros(F.col("event_timestamp"))
    late = events.where(lag_us > int(threshold.total_seconds() * 1_000_000))
    return late.groupBy("store_id", F.date_trunc("hour", F.col(TIME)).alias("ingestion_hour")).agg(
        F.count(F.lit(1)).alias("late_events"),
        F.max(F.floor(lag_us / 1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def series_arrays(series: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """Long-form series ``(key, order, values...)`` as one row per key with
    parallel arrays in ``order``, for consumers that want array series."""
    packed = F.array_sort(F.collect_list(F.struct(order, *values)))
    return series.groupBy(key).agg(packed.alias("_s")).select(
        key, F.col(f"_s.{order}").alias(order), *[F.col(f"_s.{v}").alias(v) for v in values]
    )


def expand_series(arrays: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Parallel arrays back to one row per position (zipped, not crossed)."""
    return arrays.select(key, F.inline(F.arrays_zip(*[F.col(c) for c in columns])))


# Basket size bands by number of distinct lines: (label, smallest size).
BASKET_BANDS = [("1", 1), ("2-3", 2), ("4+", 4)]


def basket_mix(events: DataFrame) -> DataFrame:
    """Per store and UTC ingestion day: baskets, revenue and share of the day's
    baskets for each basket-size band.

    Re-delivered events are counted once (first delivery). Baskets are built
    per (store, day, transaction) and then counted per band, both steps
    aggregating partially on the map side; the share is a window over one
    store-day, which holds at most one row per band.
    """
    once = first_per_key(events, ["event_id"], [(TIME, ASC)])
    baskets = once.groupBy("store_id", F.to_date(TIME).alias("event_date"), "transaction_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_revenue")
    )
    band = F.lit(BASKET_BANDS[0][0])
    for label, smallest in BASKET_BANDS[1:]:
        band = F.when(F.col("_lines") >= smallest, F.lit(label)).otherwise(band)
    per_band = baskets.groupBy("store_id", "event_date", band.alias("size_band")).agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("_revenue").cast(MONEY).alias("revenue")
    )
    day = Window.partitionBy("store_id", "event_date")
    return per_band.withColumn("basket_share", F.col("baskets") / F.sum("baskets").over(day))


def hourly_profile(events: DataFrame) -> DataFrame:
    """Events and revenue per store by weekday (1 is Monday) and hour (UTC) of the sale.

    Re-delivered events are counted once (first delivery).
    """
    once = first_per_key(events, ["event_id"], [(TIME, ASC)])
    return once.groupBy("store_id", (F.weekday("event_timestamp") + 1).alias("weekday"), F.hour("event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").cast(MONEY).alias("revenue")
    )
