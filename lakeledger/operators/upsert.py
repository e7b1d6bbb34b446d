"""Upsert of bronze landing days into a partitioned silver table on Parquet.

Each landing day is a batch. A batch is cleansed over its own rows only, and
its rows replace every stored silver row with the same transaction id, even
one with a later business date; a replaced row leaves its old partition.

Only the partitions that hold or take rows of a run are rewritten, through a staging
folder (see ``sources.partitions``). Once they are staged, the run's landing days are
recorded in an append-only log. A run that stops earlier leaves the table as it was; one
that stops later is finished by the next run; a rerun over days already logged writes nothing.

Applying several pending days in one run gives the same table as applying
them one by one: for each transaction id only its latest landing day matters,
and within that day the usual latest-row order picks the survivor. A day of
which more rows land after a run is applied again as a whole by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions import ts_literal
from lakeledger.operators.cleanse import (
    LATEST_ROW_ORDER,
    SILVER_SCHEMA,
    quality_filter,
    transform_silver,
)
from lakeledger.operators.dedup import DESC, first_per_key
from lakeledger.session import reuse
from lakeledger.sources import append_log, ensure_table
from lakeledger.sources.partitions import install_staged, stage_upsert

SILVER_PARTITIONS = ["txn_year", "txn_month", "region"]


def current_version(spark: SparkSession, root: str) -> tuple[int | None, DataFrame]:
    """The latest logged version number (None before the first run) and the log."""
    log = ensure_table(spark, f"{root}/_applied", "landed_day date, landed_until timestamp, version int")
    return log.agg(F.max("version")).first()[0], log


def apply_landing_batches(
    spark: SparkSession,
    bronze: DataFrame,
    root: str,
    now: dt.datetime,
    through: dt.date | None = None,
) -> str:
    """Apply every landing day of ``bronze`` with rows that landed after the last
    applied one (up to ``through``, inclusive, when given) to the silver table
    under ``root``.

    Returns the folder of the silver table.
    """
    version, log = current_version(spark, root)
    install_staged(spark, root, version, SILVER_SCHEMA, SILVER_PARTITIONS)
    rows = bronze
    # Plain range predicates on landed_at reach the Parquet scan: days are
    # applied in order, so pending rows landed after the last applied day.
    if through is not None:
        rows = rows.where(F.col("landed_at") < ts_literal(dt.datetime.combine(through + dt.timedelta(days=1), dt.time())))
    if version is not None:
        last = log.agg(F.max("landed_until")).first()[0]
        next_day = dt.datetime.combine(last.date() + dt.timedelta(days=1), dt.time())
        later_that_day = (F.col("landed_at") > ts_literal(last)) & (F.col("landed_at") < ts_literal(next_day))
        first = next_day if rows.where(later_that_day).isEmpty() else next_day - dt.timedelta(days=1)
        rows = rows.where(F.col("landed_at") >= ts_literal(first))
    rows = rows.withColumn("_day", F.to_date("landed_at"))
    pending_days = rows.groupBy(F.col("_day").alias("landed_day")).agg(F.max("landed_at").alias("landed_until"))
    if pending_days.isEmpty():
        if version is None:
            raise ValueError("no landing day to apply and no silver table yet")
        return f"{root}/table"

    winners = first_per_key(
        quality_filter(rows), ["transaction_id"], [("_day", DESC), *LATEST_ROW_ORDER]
    ).drop("_day")
    incoming = reuse(transform_silver(winners, now))
    version = (version or 0) + 1
    stage_upsert(spark, root, version, incoming, SILVER_SCHEMA, ["transaction_id"], SILVER_PARTITIONS)
    append_log(pending_days.withColumn("version", F.lit(version)), f"{root}/_applied")
    install_staged(spark, root, version, SILVER_SCHEMA, SILVER_PARTITIONS)
    return f"{root}/table"
