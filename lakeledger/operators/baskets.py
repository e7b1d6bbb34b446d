"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.session import reuse


def product_pairs(lines: DataFrame) -> DataFrame:
    """Every pair of products that share a basket: how often, and how much more often than by chance.

    A basket is the set of products that a transaction buys; returns do not count. Baskets
    with the same products are counted first, so that each set of products is taken apart
    only once, however often it is bought.
    """
    baskets = lines.where("quantity > 0").groupBy("transaction_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    alike = reuse(baskets.groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    total = alike.select(F.sum("n")).scalar()
    single = alike.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("baskets"))
    first = alike.where(F.size("products") > 1).select(F.posexplode("products").alias("place", "product_a"), "products", "n")
    later = F.explode(F.slice("products", F.col("place") + 2, F.size("products")))
    pairs = first.select("product_a", later.alias("product_b"), "n").groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets_together"))
    both = pairs.join(single.toDF("product_a", "baskets_a"), "product_a").join(single.toDF("product_b", "baskets_b"), "product_b")
    together, a, b = (F.col(name).cast("double") for name in ("baskets_together", "baskets_a", "baskets_b"))
    return both.select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
        (together / a).alias("confidence_ab"), (together / b).alias("confidence_ba"), (together * total / (a * b)).alias("lift"),
    )
