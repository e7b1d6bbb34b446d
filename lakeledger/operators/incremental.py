"""Incremental loads: high-water marks, merges and append-only logs.

Plain Parquet has no MERGE, so merges are expressed as joins: an upsert keeps
the stored rows whose key the source lacks and adds the source; an insert-only
merge adds the source rows whose key the target lacks. Results are written to
a new location, never over a path the same plan reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeledger.functions import ts_literal
from lakeledger.sources.sinks import absent_keys

ORDERS_DEFAULT_MARK = dt.datetime(2000, 1, 1)


def max_or_default(df: DataFrame, col: str, default: dt.datetime | None) -> DataFrame:
    """One row: the largest ``col`` or ``default`` when there is none."""
    fallback = ts_literal(default) if default is not None else F.lit(None).cast("timestamp")
    return df.agg(F.coalesce(F.max(col), fallback).alias("mark"))


def read_mark(df: DataFrame, col: str, default: dt.datetime | None) -> dt.datetime | None:
    """The high-water mark as a driver-side scalar, for use as a pushed-down literal."""
    return max_or_default(df, col, default).first()["mark"]


def after_mark(df: DataFrame, col: str, mark: dt.datetime | None) -> DataFrame:
    """Rows strictly after ``mark`` (all rows when there is no mark)."""
    if mark is None:
        return df
    return df.where(F.col(col) > ts_literal(mark))


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source rows whose key the target lacks (what an insert-only merge adds)."""
    return absent_keys(source, target, keys)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after an upsert: stored rows not in the source, plus the source."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def control_marks(control: DataFrame) -> DataFrame:
    """Current mark per entity of an append-only watermark log.

    The log keeps every mark ever written; the current mark is the largest, so
    a mark never moves back even if an older run's row is appended late.
    """
    return control.groupBy("entity").agg(F.max("last_load").alias("last_load"))


def watermark_row(
    spark: SparkSession, entity: str, previous: dt.datetime, loaded_max: dt.datetime | None
) -> DataFrame:
    """The entity's new mark: the larger of the previous mark and the batch's
    latest loaded time; unchanged when nothing was loaded."""
    new = previous if loaded_max is None or loaded_max <= previous else loaded_max
    return spark.range(1).select(
        F.lit(entity).alias("entity"), ts_literal(new).alias("last_load")
    )


def number_copies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` (projected to ``cols``) with ``copy_no`` = 1..k across the k
    identical copies of each row.

    Identical rows are interchangeable, so instead of sorting each group of
    copies in one task (a group can hold a third of all rows), each input
    partition counts its copies, a small per-group running sum over those
    partition counts gives every partition a distinct number range, and each
    partition expands its own range. The numbers 1..k are the same whatever the
    partitioning, so ids built from them are stable across reruns.
    """
    counted = df.select(*cols).withColumn("_part", F.spark_partition_id())
    per_part = counted.groupBy(*cols, "_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*cols).orderBy("_part")
    ranged = per_part.withColumn("_end", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ranged.select(
        *cols,
        F.explode(F.sequence(F.col("_end") - F.col("_n") + 1, F.col("_end"))).alias("copy_no"),
    )


def quarantine_rows(
    invalid: DataFrame, source: str, now: dt.datetime, raw_cols: Sequence[str]
) -> DataFrame:
    """Error-log rows for rejected input: ``(error_id, source, raw_data, logged_at)``.

    ``raw_data`` is the row's raw fields as compact JSON with NULLs written as
    null; ``error_id`` hashes the source, the payload and the copy number, so
    the same input always yields the same ids and a repeated reject gets one
    log row per occurrence.
    """
    payload = invalid.select(
        F.to_json(F.struct(*raw_cols), {"ignoreNullFields": "false"}).alias("raw_data")
    )
    numbered = number_copies(payload, ["raw_data"])
    return numbered.select(
        F.sha2(
            F.concat_ws("\u0001", F.lit(source), F.col("raw_data"), F.col("copy_no").cast("string")), 256
        ).alias("error_id"),
        F.lit(source).alias("source"),
        "raw_data",
        ts_literal(now).alias("logged_at"),
    )
