"""Relational tables over JDBC: parallel reads and insert-only loads.

Reads split the table into ``partitions`` ranges of a numeric or date column
so executors fetch it in parallel; loads append only the rows whose keys the
table lacks, so a repeated export inserts nothing. The keys are read back
once per load (key columns only) and matched with the incoming rows in Spark.

No database is reachable from this repository's tests, so these functions are
exercised only against a live database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.session import reuse
from lakeledger.sources.sinks import absent_keys


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    split_column: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read ``table``; with ``split_column`` the read is split into
    ``partitions`` parallel range queries between the column's bounds."""
    if split_column is None or partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds",
        properties=properties,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=bounds["lo"],
        upperBound=bounds["hi"],
        numPartitions=partitions,
        properties=properties,
    )


def insert_only_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict[str, str],
    batch_size: int = 10_000,
) -> DataFrame:
    """Append to ``table`` the rows whose ``keys`` it lacks; return those rows.

    Inserts go out in batches of ``batch_size`` rows per statement from every
    task in parallel, instead of one round trip per row.
    """
    spark = rows.sparkSession
    key_list = ", ".join(keys)
    stored = spark.read.jdbc(url, f"(SELECT {key_list} FROM {table}) stored_keys", properties=properties)
    new = absent_keys(rows, stored.select(*[F.col(k) for k in keys]), keys).select(*rows.columns)
    new = reuse(new)  # computed later, it would find the keys it has just inserted
    new.write.option("batchsize", batch_size).mode("append").jdbc(url, table, properties=properties)
    return new
