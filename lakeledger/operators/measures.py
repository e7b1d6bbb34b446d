"""BI measures over the sales fact (one row per basket line).

Revenue is ``quantity * unit_price`` summed exactly in decimals, with no
per-line rounding. Additive measures are aggregated to the coarsest useful
grain (store x month, product x year) before any dimension join, so joins see
thousands of rows rather than the fact. Distinct counts and ratios are never
summed upward; they are recomputed at each grain.

Blank-handling follows the BI conventions the dashboards expect: a customer
count treats the guest (NULL) customer as one more customer, a ratio whose
denominator is zero or missing yields its stated alternate, and a missing
prior period makes growth NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeledger.functions import kpi_status, ratio, year_month

MONEY = "decimal(38,2)"


def line_revenue() -> Column:
    return F.col("quantity") * F.col("unit_price")


def with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("year_month", year_month("sale_date"))


def customers_counted() -> Column:
    """Distinct customers with the guest (NULL) customer counted as one."""
    return F.countDistinct(F.struct(F.col("customer_id")))


def base_measures(lines: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Revenue, units, transactions, gross margin and customers for each ``by`` group."""
    agg = lines.groupBy(*by).agg(
        F.sum(line_revenue()).cast(MONEY).alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.countDistinct("transaction_id").alias("total_transactions"),
        F.sum("gross_profit").alias("_profit"),
        customers_counted().alias("active_customers"),
    )
    return agg.withColumn(
        "gross_margin_pct", ratio(F.col("_profit"), F.col("total_revenue"), 0.0)
    ).withColumn(
        "avg_revenue_per_customer", ratio(F.col("total_revenue"), F.col("active_customers"), 0.0)
    ).drop("_profit")


def month_grid(spark, first: str, last: str) -> DataFrame:
    """One row per month from ``first`` to ``last`` (``yyyy-MM``), with a month
    index and the calendar year and quarter."""
    start = dt.date(int(first[:4]), int(first[5:7]), 1)
    end = dt.date(int(last[:4]), int(last[5:7]), 1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))).alias("m")
    )
    return months.select(
        year_month("m").alias("year_month"),
        (F.year("m") * 12 + F.month("m") - 1).alias("month_index"),
        F.year("m").alias("year"),
        F.quarter("m").alias("quarter"),
    )


def monthly_store_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per store and month, the grain every time-intelligence measure starts from."""
    return with_month(lines).groupBy("store_id", "year_month").agg(
        F.sum(line_revenue()).alias("revenue")
    )


def period_measures(
    monthly: DataFrame, grid: DataFrame, keys: Sequence[str], rolling_average: bool = False
) -> DataFrame:
    """Per key and month of ``grid``: the month's revenue, year-, quarter- and
    month-to-date revenue, three-month rolling revenue (a sum), and revenue of
    the same month a year earlier. Months without sales read as NULL; each
    measure is NULL when its range has no sales.

    ``monthly`` has ``keys``, ``year_month`` and ``revenue``; ``grid`` lists
    the key values to report (as columns ``keys``) crossed with the months.
    The grid is dense in months, so the prior year is exactly 12 rows back.
    With ``rolling_average`` a ``revenue_3m_avg`` column (the sum / 3) is added.
    """
    full = grid.join(monthly, [*keys, "year_month"], "left")
    by_key = Window.partitionBy(*keys).orderBy("month_index")
    to_date = Window.unboundedPreceding, 0
    ytd = Window.partitionBy(*keys, "year").orderBy("month_index").rowsBetween(*to_date)
    qtd = Window.partitionBy(*keys, "year", "quarter").orderBy("month_index").rowsBetween(*to_date)
    rolling = by_key.rangeBetween(-2, 0)
    return full.select(
        *keys,
        "year_month",
        "month_index",
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.sum("revenue").over(ytd).cast(MONEY).alias("revenue_ytd"),
        F.sum("revenue").over(qtd).cast(MONEY).alias("revenue_qtd"),
        F.col("revenue").cast(MONEY).alias("revenue_mtd"),
        F.sum("revenue").over(rolling).cast(MONEY).alias("revenue_3m"),
        F.sum("revenue").over(by_key.rangeBetween(-12, -12)).cast(MONEY).alias("revenue_ly"),
        *([(F.sum("revenue").over(rolling) / 3).cast(MONEY).alias("revenue_3m_avg")] if rolling_average else []),
    )


def period_revenue(
    daily: DataFrame, by: Sequence[str], grains: Sequence[str], first: dt.date, last: dt.date, history: dt.date | None = None
) -> DataFrame:
    """Revenue of each ``day``, ``week``, ``month``, ``quarter`` or ``year`` that ends in ``first`` to ``last``.

    ``daily`` has the key columns ``by``, ``day`` and ``revenue``, any number of rows a day;
    sales before ``history`` (two years before ``first``'s year) or after ``last`` do not
    count. Returns a row for each key with sales, grain and period: grain, period_start, period_end and

    - revenue of the period's days. A period still open on ``last`` is cut there;
    - revenue_ytd, revenue_qtd and revenue_mtd through the period's last day;
    - revenue_3m: three whole months if that day ends a month, else the days after the
      same date three months earlier, or after that month's end if it has no such date;
    - revenue_ly: from the period's first to its last day a year earlier, 29 February
      becoming the 28th.

    Each is NULL when its range has no sales. A range is the difference of two cumulative
    daily sums, so a key needs one row for each day however many periods and measures
    there are.
    """
    history = history or dt.date(first.year - 2, 1, 1)
    known = daily.where(F.col("day").between(history, last)).groupBy(*by, "day").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.count("revenue").alias("sales")
    )
    calendar = known.select(*by).distinct().select(
        *by, F.explode(F.sequence(F.lit(history), F.lit(last))).alias("day"), F.lit(0).cast(MONEY).alias("revenue"), F.lit(0).cast("long").alias("sales")
    )
    days = known.unionByName(calendar).groupBy(*by, "day").agg(F.sum("revenue").alias("revenue"), F.sum("sales").alias("sales"))
    so_far = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = days.select(*by, "day", F.sum("revenue").over(so_far).cast(MONEY).alias("revenue"), F.sum("sales").over(so_far).alias("sales"))
    zero = F.struct(F.lit(None).cast("date").alias("day"), F.lit(0).cast(MONEY).alias("revenue"), F.lit(0).cast("long").alias("sales"))
    series = sums.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("day", "revenue", "sales"))).alias("days"))
    series = series.select(*by, F.concat(F.array(zero), "days").alias("sums"))

    def through(day: Column) -> Column:
        number = F.datediff(day, F.lit(history)) + 1
        return F.get("sums", F.greatest(F.lit(0), F.least(number, F.lit((last - history).days + 1))))

    def total(start: Column, end: Column) -> Column:
        low, high = through(F.date_sub(start, 1)), through(end)
        return F.when(high["sales"] > low["sales"], high["revenue"] - low["revenue"]).cast(MONEY)

    def period(grain: str, end: Column) -> Column:
        start = _first_day(grain, end)
        counted = F.greatest(start, F.lit(history))
        before = F.add_months(end, -3)
        recent = F.when(end == F.last_day(end), F.add_months(_first_day("month", end), -2)).otherwise(F.date_add(before, 1))
        return F.struct(
            F.lit(grain).alias("grain"), start.alias("period_start"), end.alias("period_end"), total(start, end).alias("revenue"),
            *(total(_first_day(unit, end), end).alias(f"revenue_{unit[0]}td") for unit in ("year", "quarter", "month")),
            total(recent, end).alias("revenue_3m"), total(F.add_months(counted, -12), F.add_months(end, -12)).alias("revenue_ly"),
        )

    def periods(grain: str) -> Column:
        """The periods by their last days."""
        ends = F.filter(
            F.sequence(F.lit(first), F.lit(last)), lambda day: (day == F.lit(last)) | (_first_day(grain, day) != _first_day(grain, F.date_add(day, 1)))
        )
        return F.transform(ends, lambda end: period(grain, end))

    return series.select(*by, F.inline(F.concat(*(periods(grain) for grain in grains))))


def _first_day(unit: str, day: Column) -> Column:
    return F.date_trunc(unit, day).cast("date")


def growth(current: Column, prior: Column) -> Column:
    """(current - prior) / prior with a missing current read as 0; NULL when the
    prior is missing or 0."""
    return ratio(F.coalesce(current, F.lit(0)) - prior, prior, None)


def with_growth(df: DataFrame) -> DataFrame:
    return df.withColumn("yoy_pct", growth(F.col("revenue"), F.col("revenue_ly"))).withColumn(
        "kpi_status", kpi_status(F.col("yoy_pct"))
    )


def customer_kpis(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Active customers, repeat customers (two or more distinct transactions),
    repeat rate and revenue per customer for each ``by`` group.

    Two levels: per (group, customer, transaction), then per (group, customer);
    both aggregate partially on the map side, so one very large customer does
    not pin a task.
    """
    per_txn = lines.groupBy(*by, "customer_id", "transaction_id").agg(F.sum(line_revenue()).alias("_rev"))
    per_customer = per_txn.groupBy(*by, "customer_id").agg(
        F.count(F.lit(1)).alias("_txns"), F.sum("_rev").alias("_rev")
    )
    agg = per_customer.groupBy(*by).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_txns") >= 2).alias("repeat_customers"),
        F.sum("_rev").cast(MONEY).alias("revenue"),
    )
    return agg.select(
        *by,
        "active_customers",
        "repeat_customers",
        F.when(F.col("repeat_customers") > 0, F.col("repeat_customers") / F.col("active_customers")).alias(
            "repeat_purchase_rate"
        ),
        "revenue",
        ratio(F.col("revenue"), F.col("active_customers"), None).alias("avg_revenue_per_customer"),
    )


def dense_rank_top(values: DataFrame, col: str, n: int, descending: bool, rank_name: str) -> DataFrame:
    """``(col, rank_name)`` for the ``n`` best distinct values of ``col``.

    A distributed top-k of the distinct values (a bounded ``n``-row result)
    replaces a global window over every row; the dense rank of a value is then
    its position among those ``n`` values.
    """
    order = F.col(col).desc() if descending else F.col(col).asc()
    top = values.select(col).where(F.col(col).isNotNull()).distinct().orderBy(order).limit(n)
    # At most n rows: ranking them in one ordered pass is bounded.
    return top.select(col, F.dense_rank().over(Window.orderBy(order)).cast("int").alias(rank_name))


def slice_measures(
    lines: DataFrame,
    dimensions: dict[str, tuple[DataFrame, str]],
    by: Sequence[str | Column],
    filters: Column | None = None,
) -> DataFrame:
    """Base measures for any grouping of the fact by dimension attributes.

    ``dimensions`` maps an attribute name to ``(table, join_key)``; only the
    dimensions an attribute in ``by`` (or the filter) names are joined, each
    left-joined so unknown keys give NULL attributes. ``filters`` applies to
    the joined lines before aggregation, so distinct counts and ratios are
    computed for exactly the sliced lines.
    """
    wanted = {b for b in by if isinstance(b, str)}
    if filters is not None:
        wanted |= set(dimensions)
    joined = lines
    for attr, (dim, key) in dimensions.items():
        if attr in wanted and attr not in joined.columns:
            joined = joined.join(dim.select(key, attr), key, "left")
    if filters is not None:
        joined = joined.where(filters)
    return base_measures(joined, by)
