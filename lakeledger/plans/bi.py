"""Sales semantic model jobs: base measures, time intelligence, the five
dashboard pages and row-level security.

Inputs: ``sales_fact`` (one row per basket line), ``sales_budget`` (monthly
budget per store), ``store_directory``, ``product_catalog``,
``customer_snapshots`` (for segments) and ``access_grants``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeledger.functions import kpi_status, ratio, year_month
from lakeledger.operators.baskets import product_pairs
from lakeledger.operators.customers import churned_customers, retention_cohorts
from lakeledger.operators.dedup import ASC, DESC, first_per_key
from lakeledger.operators.forecast import forecast_revenue
from lakeledger.operators.measures import (
    MONEY,
    base_measures,
    customer_kpis,
    dense_rank_top,
    growth,
    line_revenue,
    month_grid,
    monthly_store_revenue,
    period_measures,
    period_revenue,
    slice_measures,
    with_growth,
    with_month,
)
from lakeledger.operators.security import (
    executive_rows,
    regional_manager_rows,
    store_manager_rows,
    visibility_audit,
    visible_stores,
)
from lakeledger.plans.common import start, table, workspace
from lakeledger.session import reuse
from lakeledger.sources import write_overwrite

FIRST_MONTH = "2022-01"
LAST_MONTH = "2024-12"
FIRST_YEAR = 2022
LAST_YEAR = 2024
TOP_N = 10


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return table(start(spark), tables_dir, name)


def _stores(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "store_directory").select("store_id", "region")


def core_sales_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month with sales: revenue, units, transactions, gross margin,
    active customers and revenue per customer."""
    lines = with_month(_t(spark, tables_dir, "sales_fact"))
    return base_measures(lines, ["year_month"]).select(
        "year_month", "total_revenue", "total_units", "total_transactions",
        "gross_margin_pct", "active_customers", "avg_revenue_per_customer",
    )


def _regional_periods(spark, tables_dir, first_month, last_month) -> DataFrame:
    stores = _stores(spark, tables_dir)
    monthly = (
        monthly_store_revenue(_t(spark, tables_dir, "sales_fact"))
        .join(stores, "store_id")
        .groupBy("region", "year_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    grid = _region_month_grid(spark, stores, _history_start(first_month), last_month)
    return period_measures(monthly, grid, ["region"]).where(F.col("year_month") >= first_month)


def _history_start(first_month: str) -> str:
    """The month from which to-date, rolling and prior-year figures of ``first_month`` draw."""
    return f"{int(first_month[:4]) - 1:04d}-01"


def _region_month_grid(spark, stores, first_month, last_month) -> DataFrame:
    """Every region of the directory with every month of the range.

    The month list (a few dozen rows) is generated per region row by a
    ``sequence`` expression, so no join is needed to form the grid.
    """
    first = int(first_month[:4]) * 12 + int(first_month[5:7]) - 1
    last = int(last_month[:4]) * 12 + int(last_month[5:7]) - 1
    regions = stores.select("region").distinct()
    idx = regions.select("region", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("month_index"))
    return idx.select(
        "region",
        F.format_string("%04d-%02d", F.floor(F.col("month_index") / 12), F.col("month_index") % 12 + 1).alias(
            "year_month"
        ),
        "month_index",
        F.floor(F.col("month_index") / 12).cast("int").alias("year"),
        (F.floor((F.col("month_index") % 12) / 3) + 1).cast("int").alias("quarter"),
    )


def revenue_period_to_date(
    spark: SparkSession, tables_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH
) -> DataFrame:
    """Per region and month: revenue, YTD, QTD, MTD and rolling three-month revenue."""
    p = _regional_periods(spark, tables_dir, first_month, last_month)
    return p.select("region", "year_month", "revenue", "revenue_ytd", "revenue_qtd", "revenue_mtd", "revenue_3m")


def revenue_yoy_kpi(
    spark: SparkSession, tables_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH
) -> DataFrame:
    """Per region and month: revenue against the same month a year earlier,
    growth rate and KPI label."""
    p = with_growth(_regional_periods(spark, tables_dir, first_month, last_month))
    return p.select("region", "year_month", "revenue", "revenue_ly", "yoy_pct", "kpi_status")


def regional_revenue_weekly(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(FIRST_YEAR, 1, 1),
    last: dt.date = dt.date(LAST_YEAR, 12, 31),
    grain: str = "week",
) -> DataFrame:
    """Per region and week (or another ``grain``): revenue, to-date and rolling
    revenue as of its last day, the same dates a year earlier and growth."""
    per_store = _t(spark, tables_dir, "sales_fact").groupBy("store_id", F.col("sale_date").alias("day"))
    daily = per_store.agg(F.sum(line_revenue()).alias("revenue")).join(_stores(spark, tables_dir), "store_id")
    return with_growth(period_revenue(daily, ["region"], [grain], first, last).drop("grain"))


def revenue_time_measures(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(FIRST_YEAR, 1, 1), last: dt.date = dt.date(LAST_YEAR, 12, 31)
) -> DataFrame:
    """Revenue by day, week, month, quarter and year with to-date, three-month and prior-year figures.

    Each is given for the company, for regions, for categories and for both combined, as
    ``level`` tells; a column that a level lacks is null, as is one unknown to the
    directory or catalogue. Only sales from ``first`` to ``last`` count.
    """
    lines = _t(spark, tables_dir, "sales_fact").where(F.col("sale_date").between(first, last))
    sums = lines.groupBy("store_id", "product_id", F.col("sale_date").alias("day")).agg(F.sum(line_revenue()).alias("revenue"))
    named = sums.join(_stores(spark, tables_dir), "store_id", "left").join(
        _t(spark, tables_dir, "product_catalog").select("product_id", "category"), "product_id", "left"
    )
    levels = {"total": [], "region": ["region"], "category": ["category"], "region_category": ["region", "category"]}
    daily = named.groupingSets([["day", *columns] for columns in levels.values()], "day", "region", "category").agg(
        F.sum("revenue").alias("revenue"), (F.grouping("region") * 2 + F.grouping("category")).alias("lacks")
    )
    level = F.when(F.col("lacks") == 3, "total").when(F.col("lacks") == 1, "region").when(F.col("lacks") == 2, "category").otherwise("region_category")
    periods = period_revenue(
        daily.withColumn("level", level), ["level", "region", "category"], ["day", "week", "month", "quarter", "year"], first, last, history=first
    )
    return periods.select(
        "grain", "period_start", "level", "region", "category", "revenue", "revenue_ytd", "revenue_qtd", "revenue_mtd", "revenue_3m", "revenue_ly",
        growth(F.col("revenue"), F.col("revenue_ly")).alias("yoy_pct"),
    )


def sales_trends(
    spark: SparkSession, tables_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH
) -> DataFrame:
    """Company-wide monthly revenue with YTD, QTD, rolling three months and prior year."""
    monthly = (
        monthly_store_revenue(_t(spark, tables_dir, "sales_fact"))
        .groupBy("year_month")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("_all", F.lit(1))
    )
    grid = month_grid(spark, _history_start(first_month), last_month).withColumn("_all", F.lit(1))
    p = period_measures(monthly, grid, ["_all"]).where(F.col("year_month") >= first_month)
    p = p.withColumn("yoy_pct", growth(F.col("revenue"), F.col("revenue_ly")))
    return p.orderBy("month_index").select(
        "year_month", "revenue", "revenue_ytd", "revenue_qtd", "revenue_3m", "revenue_ly", "yoy_pct"
    )


def revenue_vs_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and month in either the sales or the budget: revenue, budget
    and relative variance (NULL without a usable budget)."""
    revenue = monthly_store_revenue(_t(spark, tables_dir, "sales_fact"))
    budget = (
        _t(spark, tables_dir, "sales_budget")
        .groupBy("store_id", year_month("budget_month").alias("year_month"))
        .agg(F.sum("budget_amount").alias("budget"))
    )
    both = revenue.join(budget, ["store_id", "year_month"], "full_outer")
    return both.select(
        "store_id",
        "year_month",
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("budget").cast(MONEY).alias("budget"),
        growth(F.col("revenue"), F.col("budget")).alias("vs_budget_pct"),
    )


def customer_kpis_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: active customers, repeat customers and rate, revenue per customer."""
    return customer_kpis(with_month(_t(spark, tables_dir, "sales_fact")), ["year_month"])


def _named_revenue(spark, tables_dir, by_year: bool) -> DataFrame:
    """Revenue and gross profit per product name (and year), same-named products merged.
    The fact is reduced to product (and year) before the catalogue join."""
    lines = _t(spark, tables_dir, "sales_fact")
    keys = ["product_id", F.year("sale_date").alias("year")] if by_year else ["product_id"]
    per_product = lines.groupBy(*keys).agg(
        F.sum(line_revenue()).alias("revenue"), F.sum("gross_profit").alias("profit")
    )
    names = _t(spark, tables_dir, "product_catalog").select("product_id", "product_name")
    group = ["year", "product_name"] if by_year else ["product_name"]
    return per_product.join(names, "product_id").groupBy(*group).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("profit").alias("profit")
    )


def product_rank_by_year(
    spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, n: int = TOP_N
) -> DataFrame:
    """Per year and catalogue product name: revenue, dense revenue rank (unsold
    names rank as 0 revenue) and a top-N flag."""
    named = _named_revenue(spark, tables_dir, by_year=True)
    names = _t(spark, tables_dir, "product_catalog").select("product_name").distinct()
    grid = names.select("product_name", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    full = grid.join(named.select("year", "product_name", "revenue"), ["year", "product_name"], "left")
    w = Window.partitionBy("year").orderBy(F.coalesce(F.col("revenue"), F.lit(0)).desc())
    ranked = full.withColumn("revenue_rank", F.dense_rank().over(w).cast("int"))
    return ranked.select(
        F.col("year").cast("int").alias("year"),
        "product_name",
        "revenue",
        "revenue_rank",
        F.when(F.col("revenue_rank") <= n, 1).otherwise(0).alias("top_n_flag"),
    )


def category_region_year_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base measures for every (category, region, year) with sales; unknown
    products or stores give a NULL category or region."""
    dims = {
        "category": (_t(spark, tables_dir, "product_catalog"), "product_id"),
        "region": (_stores(spark, tables_dir), "store_id"),
    }
    m = slice_measures(_t(spark, tables_dir, "sales_fact"), dims, ["category", "region", F.year("sale_date").alias("year")])
    return m.select(
        "category", "region", F.col("year").cast("int").alias("year"), "total_revenue", "total_units",
        "total_transactions", "gross_margin_pct", "active_customers",
    )


def yearly_region_summary(lines: DataFrame, stores: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per year and region with sales: revenue, margin, units, prior-year
    revenue, growth and KPI label. Lines of unknown stores are left out."""
    per_store = lines.groupBy("store_id", F.year("sale_date").alias("year")).agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum("gross_profit").alias("profit"),
        F.sum("quantity").alias("units"),
    )
    yearly = per_store.join(stores, "store_id").groupBy("year", "region").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("units").cast("long").alias("units"),
    )
    # The year before, exactly (a gap year gives NULL); a region has one row per year.
    prior_year = Window.partitionBy("region").orderBy("year").rangeBetween(-1, -1)
    out = yearly.withColumn("revenue_ly", F.sum("revenue").over(prior_year).cast(MONEY)).where(
        F.col("year").between(first_year, last_year)
    )
    yoy = growth(F.col("revenue"), F.col("revenue_ly"))
    return out.select(
        F.col("year").cast("int").alias("year"),
        "region",
        "revenue",
        ratio(F.col("profit"), F.col("revenue"), 0.0).alias("gross_margin_pct"),
        "units",
        "revenue_ly",
        yoy.alias("yoy_pct"),
        kpi_status(yoy).alias("kpi_status"),
    )


def executive_summary(
    spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Executive page: per year and region, revenue, margin, units and growth."""
    return yearly_region_summary(
        _t(spark, tables_dir, "sales_fact"), _stores(spark, tables_dir), first_year, last_year
    )


def product_leaders(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top and bottom ``n`` product names by revenue (dense ranks, ties kept), with margin."""
    sold = reuse(_named_revenue(spark, tables_dir, by_year=False))
    top = dense_rank_top(sold, "revenue", n, descending=True, rank_name="top_rank")
    bottom = dense_rank_top(sold, "revenue", n, descending=False, rank_name="bottom_rank")
    leaders = sold.join(top, "revenue", "left").join(bottom, "revenue", "left")
    # Ranks among all sold names: a name outside the top n gets its full dense rank.
    total_distinct = sold.select(F.countDistinct("revenue")).scalar()
    return leaders.where(F.col("top_rank").isNotNull() | F.col("bottom_rank").isNotNull()).select(
        "product_name",
        "revenue",
        ratio(F.col("profit"), F.col("revenue"), 0.0).alias("gross_margin_pct"),
        F.coalesce(F.col("top_rank"), (total_distinct + 1 - F.col("bottom_rank")).cast("int")).alias("top_rank"),
        F.coalesce(F.col("bottom_rank"), (total_distinct + 1 - F.col("top_rank")).cast("int")).alias("bottom_rank"),
    )


def regional_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, region and grand-total rows of revenue, units and distinct
    transactions; unknown stores fall under a NULL region."""
    lines = _t(spark, tables_dir, "sales_fact").join(_stores(spark, tables_dir), "store_id", "left")
    rolled = lines.rollup("region", "store_id").agg(
        F.sum(line_revenue()).cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("transaction_id").alias("transactions"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "store").when(F.col("_g") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region", "store_id", "revenue", "units", "transactions")


def customer_segment_map(snapshots: DataFrame) -> DataFrame:
    """Each customer's segment in the latest extract that holds it."""
    return first_per_key(
        snapshots.select("customer_id", "snapshot_no", "extracted_at", "segment"),
        ["customer_id"],
        [("snapshot_no", DESC), ("extracted_at", DESC), ("segment", ASC)],
    ).select("customer_id", "segment")


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment (NULL for guests and unknown customers): customers, revenue,
    revenue per customer and repeat purchase rate over all time."""
    lines = _t(spark, tables_dir, "sales_fact")
    per_txn = lines.groupBy("customer_id", "transaction_id").agg(F.sum(line_revenue()).alias("_rev"))
    per_customer = per_txn.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_txns"), F.sum("_rev").alias("_rev")
    )
    segments = customer_segment_map(_t(spark, tables_dir, "customer_snapshots"))
    tagged = per_customer.join(segments, "customer_id", "left")
    agg = tagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("_rev").cast(MONEY).alias("revenue"),
        F.count_if(F.col("_txns") >= 2).alias("_repeat"),
    )
    return agg.select(
        "segment",
        "active_customers",
        "revenue",
        ratio(F.col("revenue"), F.col("active_customers"), None).alias("avg_revenue_per_customer"),
        F.when(F.col("_repeat") > 0, F.col("_repeat") / F.col("active_customers")).alias("repeat_purchase_rate"),
    )


def rls_regional_manager(spark: SparkSession, tables_dir: str, user: str = "rm.north@corp.example") -> DataFrame:
    """Sales rows of the stores in the user's region (regional-manager role)."""
    return regional_manager_rows(
        _t(spark, tables_dir, "sales_fact"), _stores(spark, tables_dir), _t(spark, tables_dir, "access_grants"), user
    )


def rls_store_manager(spark: SparkSession, tables_dir: str, user: str = "sm.st0001@corp.example") -> DataFrame:
    """Sales rows of the user's own stores (store-manager role)."""
    return store_manager_rows(_t(spark, tables_dir, "sales_fact"), _t(spark, tables_dir, "access_grants"), user)


def rls_executive(spark: SparkSession, tables_dir: str, user: str = "exec1@corp.example") -> DataFrame:
    """Every sales row for an executive; none otherwise."""
    return executive_rows(_t(spark, tables_dir, "sales_fact"), _t(spark, tables_dir, "access_grants"), user)


def rls_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each granted user can see: roles, stores, revenue and grant conflicts."""
    return visibility_audit(
        _t(spark, tables_dir, "sales_fact"), _stores(spark, tables_dir), _t(spark, tables_dir, "access_grants")
    )


def secured_executive_summary(
    spark: SparkSession,
    tables_dir: str,
    user: str = "rm.north@corp.example",
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """The executive page computed only over the sales rows the user may see."""
    stores = _stores(spark, tables_dir)
    allowed = visible_stores(_t(spark, tables_dir, "access_grants"), stores, user)
    lines = _t(spark, tables_dir, "sales_fact").join(allowed, "store_id", "left_semi")
    return yearly_region_summary(lines, stores, first_year, last_year)


PAGES = {
    "executive_summary": executive_summary,
    "sales_trends": sales_trends,
    "product_leaders": product_leaders,
    "regional_breakdown": regional_breakdown,
    "customer_segments": customer_segments,
}


def bi_model_refresh(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Scheduled refresh of the semantic model: monthly measures, time
    intelligence, budget variance and the five dashboard pages, each written
    as a table. Returns one row per written table with its row count."""
    lake = workspace(spark, "bi_model", lake_dir)
    tables = {
        "core_sales_measures": core_sales_measures,
        "revenue_period_to_date": revenue_period_to_date,
        "revenue_yoy_kpi": revenue_yoy_kpi,
        "revenue_vs_budget": revenue_vs_budget,
        "customer_kpis_monthly": customer_kpis_monthly,
        "product_rank_by_year": product_rank_by_year,
        **PAGES,
    }
    written = []
    for name, job in tables.items():
        path = f"{lake}/{name}"
        write_overwrite(job(spark, tables_dir), path)
        written.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"
        ))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers are active in every later month, and what they spend."""
    return retention_cohorts(_t(spark, tables_dir, "sales_fact"))


def customer_churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that are in one extract and not in the next, with last segment and lifetime revenue."""
    return churned_customers(_t(spark, tables_dir, "customer_snapshots"), _t(spark, tables_dir, "sales_fact"))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in a basket, and how much more often than by chance."""
    return product_pairs(_t(spark, tables_dir, "sales_fact"))


def store_revenue_forecast(spark: SparkSession, tables_dir: str, train_end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Expected monthly revenue of every store for the year after ``train_end``."""
    return forecast_revenue(_t(spark, tables_dir, "sales_fact"), train_end)


__all__ = [
    "customer_churn_flags",
    "customer_retention_cohorts",
    "product_affinity",
    "store_revenue_forecast",
    "revenue_time_measures",
    "bi_model_refresh",
    "category_region_year_slice",
    "core_sales_measures",
    "customer_kpis_monthly",
    "customer_segments",
    "executive_summary",
    "product_leaders",
    "product_rank_by_year",
    "regional_breakdown",
    "revenue_period_to_date",
    "revenue_vs_budget",
    "revenue_yoy_kpi",
    "rls_executive",
    "rls_regional_manager",
    "rls_store_manager",
    "rls_visibility",
    "sales_trends",
    "secured_executive_summary",
]


def store_budget_attainment_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and budgeted month: year-to-date revenue against year-to-date
    budget, counting only months that carry a budget, and the attainment ratio
    (NULL when the year-to-date budget is missing or 0).

    Revenue is reduced to store x month before the join with the budget, and
    the running sums are windows over one store-year (at most twelve rows).
    """
    revenue = monthly_store_revenue(_t(spark, tables_dir, "sales_fact"))
    budget = (
        _t(spark, tables_dir, "sales_budget")
        .groupBy("store_id", year_month("budget_month").alias("year_month"))
        .agg(F.sum("budget_amount").alias("budget"))
    )
    months = budget.join(revenue, ["store_id", "year_month"], "left")
    ytd = Window.partitionBy("store_id", F.substring("year_month", 1, 4)).orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = months.select(
        "store_id",
        "year_month",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(ytd).cast(MONEY).alias("revenue_ytd"),
        F.sum("budget").over(ytd).cast(MONEY).alias("budget_ytd"),
    )
    return out.withColumn("attainment_pct", ratio(F.col("revenue_ytd"), F.col("budget_ytd"), None))


__all__ += ["store_budget_attainment_ytd"]
