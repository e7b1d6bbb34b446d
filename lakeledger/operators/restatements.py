"""How the reported revenue of past days changes as late and corrected transactions land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.cleanse import LATEST_ROW_ORDER, money_product, quality_filter
from lakeledger.operators.dedup import first_per_key
from lakeledger.operators.measures import MONEY


def revenue_restatements(bronze: DataFrame) -> DataFrame:
    """Transactions and revenue of each sales day after every landing day that changed them.

    Follows the daily upserts into silver: a transaction's row of one landing day replaces
    that of an earlier one. So each landing takes the former figures off their day and adds
    the new ones to theirs, and running sums over these changes give the state after each
    landing, without a silver table for each.
    """
    landed = quality_filter(bronze).withColumn("landed_date", F.to_date("landed_at"))
    winners = first_per_key(landed, ["transaction_id", "landed_date"], LATEST_ROW_ORDER)
    amount = money_product(F.col("quantity"), F.col("unit_price")).cast("decimal(28,2)")
    figures = F.struct(F.to_date("transaction_date").alias("txn_date"), F.lit(1).alias("n"), amount.alias("amount"))
    former = F.lag("figures").over(Window.partitionBy("transaction_id").orderBy("landed_date"))  # a row per landing day
    taken = F.struct(F.col("former.txn_date").alias("txn_date"), (-F.col("former.n")).alias("n"), (-F.col("former.amount")).alias("amount"))
    changes = (
        winners.select("transaction_id", "landed_date", figures.alias("figures")).withColumn("former", former)
        .select("landed_date", F.explode(F.array_compact(F.array("figures", F.when(F.col("former").isNotNull(), taken)))).alias("change"))
        .groupBy("change.txn_date", "landed_date").agg(F.sum("change.n").alias("n"), F.sum("change.amount").cast(MONEY).alias("revenue_change"))
        .where("n != 0 or revenue_change != 0")
    )
    so_far = Window.partitionBy("txn_date").orderBy("landed_date")  # a row per landing day
    return changes.select(
        "txn_date", "landed_date", F.sum("n").over(so_far).alias("transactions"),
        F.sum("revenue_change").over(so_far).cast(MONEY).alias("revenue"), "revenue_change",
    )
