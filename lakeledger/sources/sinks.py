"""Writers for the lake and the control tables.

Partitioned writes ask AQE to rebalance rows by the partition columns, so a
hot partition value (one store or region with a third of all rows) is split
over several tasks and files instead of landing on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Folder value of an empty text: Spark itself would store it as null.
BLANK = " "


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a readable table is stored at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Create an empty table at ``path`` unless one exists; return the stored table.

    ``mode("ignore")`` leaves an existing table untouched, so the call is safe
    to repeat and needs no existence probe.
    """
    spark.createDataFrame([], schema).write.format(fmt).mode("ignore").save(path)
    return spark.read.format(fmt).load(path)


def with_folder_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` with empty text in the partition columns ``by`` as its folder value."""
    texts = [c for c in by if isinstance(df.schema[c].dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == "", BLANK).otherwise(F.col(c)) for c in texts}) if texts else df


def read_partitioned(spark: SparkSession, path: str, schema: StructType, by: Sequence[str]) -> DataFrame:
    """A table partitioned by ``by``, with its declared types and column order.

    Empty text in a partition column comes back as such, and so does a single space.
    """
    stored = spark.read.schema(schema).parquet(path)
    texts = {f.name for f in schema if f.name in by and isinstance(f.dataType, StringType)}
    return stored.select(
        *(F.when(F.col(c) == BLANK, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in schema.fieldNames())
    )


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite", fmt: str = "parquet"
) -> None:
    """Write ``df`` partitioned by ``by``; rows are rebalanced on ``by`` first."""
    (
        with_folder_values(df, by).hint("rebalance", *by)
        .write.format(fmt)
        .mode(mode)
        .partitionBy(*by)
        .save(path)
    )


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Fully replace an unpartitioned table."""
    df.write.format(fmt).mode("overwrite").save(path)


def absent_keys(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose ``keys`` do not occur in ``stored``.

    A left anti join can only build its hash table on the right side, which
    here is the large stored table. Instead the stored keys are first
    semi-joined with the (usually small) incoming keys, which lets the incoming
    side be the build side, and the anti join then runs against that small
    match set. The stored table is scanned for its key columns, not shuffled.
    """
    keys = list(keys)
    present = stored.select(*keys).join(rows.select(*keys), keys, "left_semi")
    return rows.join(present, keys, "left_anti")


def insert_new_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    observe=None,
) -> DataFrame:
    """Append the rows whose ``keys`` the stored table lacks; return those rows.

    The first call creates the table. Rerunning with the same rows appends
    nothing, so the write is idempotent. ``observe`` is an optional
    ``(Observation, [Column, ...])`` pair measured over the appended rows.
    """
    stored = ensure_table(spark, path, rows.schema, fmt)
    new = absent_keys(rows, stored, keys).select(*rows.columns)
    if observe is not None:
        obs, metrics = observe
        new = new.observe(obs, *metrics)
    writer = new.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return new


def append_log(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to an append-only log table."""
    df.write.format(fmt).mode("append").save(path)
