"""Session conventions shared by every job.

Jobs compute calendar fields (dates, months, hours) in UTC, so each job pins
the session time zone before it builds a plan. Jobs that write tables put them
in a folder under the shared checkpoint location the cluster names in
``spark.checkpoint.dir``; the location is never a machine-local default.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone, and this Python process's, to UTC.

    PySpark converts naive Python datetimes (collected rows, literals, created
    frames) with the process's local zone, while SQL text is read in the
    session zone; pinning both keeps a watermark read back from a table and
    written again on the same instant, whatever zone the driver host uses.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if os.environ.get("TZ") != "UTC":
        os.environ["TZ"] = "UTC"
        time.tzset()
    return spark


#: Data in a batch of rows that goes to a Python task or comes back.
BATCH_BYTES = 2 << 20


def small_batches(spark: SparkSession) -> SparkSession:
    """Bound the batches in which rows travel to Python tasks by their size.

    By default Spark allows 10,000 rows and 64 MB. With long texts an executor then holds many
    times BATCH_BYTES, outside its heap too, for each task and direction.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a job must not fall back to a
    machine-local folder, which executors on other hosts cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/lakeledger/{job}-{uuid.uuid4().hex[:12]}"


def reuse(df):
    """Materialise a small intermediate result that several branches read.

    A reliable ``checkpoint`` (written under the shared checkpoint folder, so
    it survives executor loss) cuts the lineage, and every later branch scans
    the stored result instead of recomputing the plan over the source tables.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
