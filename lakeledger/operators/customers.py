"""Customer analytics: relative scores, retention of cohorts, and customers lost between extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.dedup import ASC, DESC, first_per_key
from lakeledger.operators.marts import recency_frequency_monetary
from lakeledger.operators.measures import MONEY, line_revenue
from lakeledger.session import reuse

SCORES = 5
#: What each score compares, growing from worst to best; no known purchase date is worst of all.
SCORED = {
    "recency_score": "coalesce(-recency_days, -2147483648)",
    "frequency_score": "frequency",
    "monetary_score": "monetary_value",
}


def score_limits(customers: DataFrame, total: int) -> dict[str, list]:
    """For each score the values that a customer must exceed to gain a point.

    The k-th limit is the value at place ceil(k * total / 5) from the worst. To find it
    without sorting all customers in one task, distinct values are counted and dealt to
    partitions by range; only the sums of whole partitions are added up in one place.
    """
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("score"), F.expr(value).cast(MONEY).alias("value")) for name, value in SCORED.items())))
    counts = customers.select(each.alias("c")).select("c.*").groupBy("score", "value").agg(F.count(F.lit(1)).alias("n"))
    dealt = reuse(counts.repartitionByRange("score", "value").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("score").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("score", "part").agg(F.sum("n").alias("held")).select("score", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    through = F.col("before") + F.sum("n").over(Window.partitionBy("score", "part").orderBy("value"))
    placed = dealt.join(parts, ["score", "part"]).withColumn("through", through)
    places = [-(-k * total // SCORES) for k in range(1, SCORES)]
    limits = placed.groupBy("score").agg(F.array(*(F.min(F.when(F.col("through") >= place, F.col("value"))) for place in places)).alias("limits"))
    return {row.score: row.limits for row in limits.collect()}  # a row per score


def rfm_scores(silver: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every known customer, each scored from 1 (worst) to 5.

    A score is 1 plus the whole part of 5 x the share of customers who are strictly worse,
    so equal customers share a score. Spend is summed exactly.
    """
    exact = silver.withColumn("total_amount", F.col("total_amount").cast("decimal(28,2)"))
    customers = reuse(recency_frequency_monetary(exact).where("customer_id is not null"))
    limits = score_limits(customers, customers.count())
    points = {
        name: sum(((F.expr(value).cast(MONEY) > F.lit(limit)).cast("int") for limit in limits.get(name, [])), F.lit(1)).alias(name)
        for name, value in SCORED.items()
    }
    return customers.select("customer_id", "recency_days", "frequency", F.col("monetary_value").cast(MONEY).alias("monetary_value"), *points.values())


def retention_cohorts(lines: DataFrame) -> DataFrame:
    """For each month's new customers, how many come back in each later month and what they spend.

    Guests are left out. Every cohort has a row for each month up to the latest one with sales.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    active = lines.where("customer_id is not null and sale_date is not null").groupBy("customer_id", month.alias("month")).agg(F.sum(line_revenue()).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))  # a row per active month
    found = reuse(
        active.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    months = F.explode(F.sequence("cohort", found.select(F.max("month")).scalar())).alias("month")
    grid = found.where("cohort = month").select("cohort", F.col("active_customers").alias("cohort_customers"), months)
    returned = F.coalesce("active_customers", F.lit(0)).cast("long")
    return grid.join(found, ["cohort", "month"], "left").select(
        F.date_format(F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)), "yyyy-MM").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_customers",
        returned.alias("active_customers"),
        (returned / F.col("cohort_customers")).alias("retention_rate"),
        "revenue",
    )


def churned_customers(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers of an extract that the next extract lacks, with their segment and lifetime revenue.

    A customer who returns and leaves again has a row for each time. The last extract flags nobody.
    """
    rows = snapshots.select("snapshot_no", "customer_id", "extracted_at", "segment")
    held = first_per_key(rows, ["snapshot_no", "customer_id"], [("extracted_at", DESC), ("segment", ASC)])
    numbers = rows.select("snapshot_no").distinct()  # a row per extract
    steps = numbers.withColumn("missing_snapshot", F.lead("snapshot_no").over(Window.orderBy("snapshot_no"))).where("missing_snapshot is not null")
    following = F.lead("snapshot_no").over(Window.partitionBy("customer_id").orderBy("snapshot_no"))
    gone = held.withColumn("following", following).join(F.broadcast(steps), "snapshot_no").where("following is null or following > missing_snapshot")
    revenue = lines.where("customer_id is not null").groupBy("customer_id").agg(F.sum(line_revenue()).cast(MONEY).alias("lifetime_revenue"))
    return gone.join(revenue, "customer_id", "left").select(
        "customer_id", F.col("snapshot_no").alias("last_snapshot"), "missing_snapshot", "segment", "lifetime_revenue"
    )
