"""Upserts that rewrite only the partitions they touch.

A table lies in ``<root>/table``. An upsert finds the partitions that hold its keys or
take its rows, and writes them anew to ``<root>/staged/<version>``. From there they are
installed: each replaces its folder in the table, and one whose rows all moved away gets
an empty file. All other files stay as they are. The caller logs a version once it is
staged; until it is installed the staged copy is kept, so an upsert that stops at any step
is finished by the next run. Versions count up from 1, which creates the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeledger.sources.sinks import append_log, ensure_table, with_folder_values
from lakeledger.sources.tables import plain_paths

INSTALLED_SCHEMA = "version int"


def _write(rows: DataFrame, path: str, by: Sequence[str], mode: str) -> None:
    rows.write.partitionBy(*by).option("partitionOverwriteMode", mode).mode("overwrite").parquet(path)


def _partition(folder: str, by: Sequence[str]) -> str:
    return "/".join(unquote(folder).split("/")[-len(by) :])


def stage_upsert(
    spark: SparkSession, root: str, version: int, incoming: DataFrame, schema: StructType, keys: Sequence[str], by: Sequence[str],
    among: Column | None = None,
) -> None:
    """Write the partitions of the table as they are once ``incoming`` has replaced the rows of its keys.

    ``incoming`` is read several times, so it should be a stored result. Only the key columns
    of the table are read as a whole, and only the names of touched partitions reach the driver.
    A caller that knows where the touched partitions lie gives ``among``, a condition on the
    columns ``by``; others are then not searched.
    """
    incoming = with_folder_values(incoming, by)
    touched: list[str] = []
    merged = incoming
    if version > 1:
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_folder")
        table = spark.read.schema(schema).parquet(f"{root}/table")
        stored = (table if among is None else table.where(among)).select(*dict.fromkeys([*keys, *by]), folder)
        takes = incoming.select(*(F.col(c).alias(f"_{c}") for c in by)).distinct()
        same = F.lit(True)
        for c in by:
            same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        holding = stored.join(incoming.select(*keys), list(keys), "left_semi").select("_folder")
        folders = holding.union(stored.join(takes, same, "left_semi").select("_folder")).distinct()
        touched = [row[0] for row in folders.collect()]
    if touched:
        rows = spark.read.schema(schema).option("basePath", f"{root}/table").parquet(*plain_paths(touched))
        merged = rows.join(incoming.select(*keys), list(keys), "left_anti").unionByName(incoming.select(*rows.columns))
    staged = f"{root}/staged/{version}"
    _write(merged.hint("rebalance", *by), f"{staged}/rows", by, "static")
    filled = {_partition(file.rsplit("/", 1)[0], by) for file in spark.read.schema(schema).parquet(f"{staged}/rows").inputFiles()}
    emptied = [(name,) for folder in touched if (name := _partition(folder, by)) not in filled]
    spark.createDataFrame(emptied, "partition string").write.mode("overwrite").parquet(f"{staged}/emptied")


def install_staged(spark: SparkSession, root: str, version: int | None, schema: StructType, by: Sequence[str]) -> None:
    """Put the partitions of a staged version into the table, unless that was done before.

    Staged files are already dealt out by partition, so they are copied without a shuffle.
    """
    installed = ensure_table(spark, f"{root}/_installed", INSTALLED_SCHEMA).agg(F.max("version")).first()[0] or 0
    if version is None or version <= installed:
        return
    staged = f"{root}/staged/{version}"
    _write(spark.read.schema(schema).parquet(f"{staged}/rows"), f"{root}/table", by, "dynamic")
    inside = StructType([field for field in schema if field.name not in by])
    for row in spark.read.parquet(f"{staged}/emptied").collect():
        spark.createDataFrame([], inside).write.mode("overwrite").parquet(f"{root}/table/{row['partition']}")
    append_log(spark.createDataFrame([(version,)], INSTALLED_SCHEMA), f"{root}/_installed")
