"""Bronze landing of raw files.

Rows are landed untransformed, with the file each came from and the load
time. Landing is insert-only per source file: files already in the bronze
table are skipped, so rerunning a landing over the same folder adds nothing
and newly arrived files are picked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions import ts_literal
from lakeledger.sources.sinks import absent_keys, ensure_table
from lakeledger.sources.tables import read_csv_text

#: Stands for a null in the typed reader of CSV files, so that it stays apart from empty text.
NO_VALUE = "\x00null"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Raw records as landed (files in nested folders included), with the path of
    their file: CSV and JSON as text columns, other formats as stored."""
    if fmt == "csv":
        return read_csv_text(spark, path).drop("source_name")
    reader = spark.read.option("recursiveFileLookup", True)
    rows = reader.text(path).withColumnRenamed("value", "body") if fmt == "json" else reader.format(fmt).load(path)
    return rows.select("*", F.col("_metadata.file_path").alias("source_file"))


def land_files(spark: SparkSession, path: str, fmt: str, target: str, now: dt.datetime) -> DataFrame:
    """Append the records of files under ``path`` not yet in ``target``; return the bronze table."""
    raw = read_raw(spark, path, fmt).withColumn("bronze_loaded_at", ts_literal(now))
    stored = ensure_table(spark, target, raw.schema)
    new_files = absent_keys(raw.select("source_file").distinct(), stored, ["source_file"])
    raw.join(new_files, "source_file", "left_semi").select(*raw.columns).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def ingest_typed_files(
    spark: SparkSession, path: str, schema: str, target: str, progress: str, now: dt.datetime
) -> DataFrame:
    """Append the records of new files under ``path`` to a typed table; return the table.

    ``<path>/csv`` holds CSV files whose header names the columns of ``schema`` in their
    order, ``<path>/json`` files with one object per line. The files are read as a stream
    that ends with the last one present. ``progress`` keeps which files were read, and the
    table lists the files of finished batches only, so a run after a stop neither loses nor
    repeats a record.

    Values are taken as they are: in CSV nothing between two commas is null and ``""`` is
    empty text; outer spaces stay. Times are ISO 8601 with an offset. A record that does
    not fit the types, or a header with other names, stops the ingest rather than lose a value.
    """
    reader = spark.readStream.schema(schema).options(mode="FAILFAST", timestampFormat=TIME_FORMAT)
    csv = reader.options(header=True, enforceSchema=False, multiLine=True, escape='"', nullValue=NO_VALUE).csv(f"{path}/csv")
    json = spark.readStream.schema(schema).options(mode="FAILFAST", timestampFormat=TIME_FORMAT).json(f"{path}/json")
    rows = csv.unionByName(json).withColumn("bronze_loaded_at", ts_literal(now))
    rows.writeStream.format("parquet").option("checkpointLocation", progress).trigger(availableNow=True).start(target).awaitTermination()
    return spark.read.schema(rows.schema).parquet(target)
