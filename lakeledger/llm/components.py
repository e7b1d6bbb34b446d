"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component.

    ``links`` has a and b. In each round a node takes the smallest label around it and
    then the label of that label, so rounds grow with the logarithm of a chain's length.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.unionByName(both.select("a", F.col("a").alias("b"))).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    while True:
        labels = stored(labels, "components")
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        far = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        new = near.join(far, "near").select(F.col("a").alias("node"), F.least("near", "far").alias("component"))
        new = stored(new, "components")
        if new.join(labels, ["node", "component"], "left_anti").isEmpty():
            return new
        labels = new
