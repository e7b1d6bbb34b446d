"""Idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
micro-batch with the same id. Each sink writes a batch's rows into partition
folders keyed by the batch id (and, for event tables, by ingestion date first)
with dynamic partition overwrite, so a replay rewrites exactly the folders
the first attempt wrote instead of adding rows twice. Lookups against rows
already written exclude the batch's own folders, so a replay computes what the
first attempt did, and a look-back horizon prunes whole date folders, so the
cost of a lookup does not grow with the table's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"
DAY = "ingestion_date"


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _partitions(schema: StructType) -> list[str]:
    return [DAY, BATCH] if "ingestion_time" in schema.fieldNames() else [BATCH]


def _with_partitions(df: DataFrame, batch_id: int) -> DataFrame:
    out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if "ingestion_time" in df.columns:
        out = out.withColumn(DAY, F.to_date("ingestion_time"))
    return out


def ensure_batch_table(spark: SparkSession, root: str, schema: StructType | str) -> None:
    """Create the table with one empty placeholder partition folder unless it
    exists, so readers discover the same partition columns before and after
    the first batch."""
    folder = "/".join(f"{p}={'1970-01-01' if p == DAY else -1}" for p in _partitions(_schema(schema)))
    spark.createDataFrame([], _schema(schema)).write.mode("ignore").parquet(f"{root}/{folder}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    (
        _with_partitions(df, batch_id)
        .write.partitionBy(*_partitions(df.schema))
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Every written row with its partition columns."""
    full = StructType(list(_schema(schema).fields))
    if DAY in _partitions(full):
        full = full.add(DAY, "date")
    full = full.add(BATCH, "long")
    return spark.read.schema(full).parquet(root)


def _drop_partitions(df: DataFrame) -> DataFrame:
    return df.drop(BATCH, DAY)


def read_rows(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Every written row, without the partition columns."""
    return _drop_partitions(read_batches(spark, root, schema))


def before_batch(
    spark: SparkSession, root: str, batch_id: int, schema: StructType | str, since: dt.datetime | None = None
) -> DataFrame:
    """Rows written by other batches, optionally only those ingested at or
    after ``since`` (whole earlier date folders are skipped)."""
    rows = read_batches(spark, root, schema).where(F.col(BATCH) != batch_id)
    if since is not None:
        rows = rows.where((F.col(DAY) >= F.lit(since.date())) & (F.col("ingestion_time") >= F.lit(since)))
    return _drop_partitions(rows)


def read_since(spark: SparkSession, root: str, schema: StructType | str, since: dt.datetime) -> DataFrame:
    """Rows ingested at or after ``since``; earlier date folders are skipped."""
    rows = read_batches(spark, root, schema).where(
        (F.col(DAY) >= F.lit(since.date())) & (F.col("ingestion_time") >= F.lit(since))
    )
    return _drop_partitions(rows)
