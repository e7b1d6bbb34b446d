"""Readers for the stored layers and raw landing files."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one stored table; filters and projections push into the scan."""
    return spark.read.format(fmt).load(table_path(base, name))


def plain_paths(files: Sequence[str]) -> list[str]:
    """Paths as a reader takes them, from file metadata: not encoded, and no character is a pattern."""
    return [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file)) for file in files]


def header_groups(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The headers of the CSV files under ``path``, each with the files that start with it.

    The first lines are found in one pass over the files' lines; only they reach the
    driver. An empty file has no header and is left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    headers = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [(next(csv.reader([row["header"].removeprefix("\ufeff")])), row["files"]) for row in headers.collect()]


def read_csv_text(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Headered CSV files with every field as text, and the path and name of its file.

    Columns bind by the names in each file's own header, trimmed and lower-cased, so
    files may order them differently or lack some, whose values are then null. A file
    that lacks a ``required`` column, or has a name twice, raises ``ValueError`` before
    any row is read. Text in double quotes may hold commas, line breaks and doubled
    quotes; outer spaces are kept. Empty text becomes null.
    """
    columns: dict[str, None] = {}
    groups = []
    for header, files in header_groups(spark, path):
        names = [name.strip().lower() for name in header]
        missing = [name for name in required if name not in names]
        if missing:
            raise ValueError(f"missing required columns: {', '.join(missing)} in {files[0]}")
        if len(set(names)) < len(names):
            raise ValueError(f"column names collide in {files[0]}: {', '.join(names)}")
        columns.update(dict.fromkeys(names))
        groups.append((names, plain_paths(files)))
    out = spark.createDataFrame([], ", ".join(f"`{name}` string" for name in [*(columns or required), "source_file", "source_name"]))
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    for names, files in groups:
        reader = spark.read.options(header=True, multiLine=True, escape='"').schema(", ".join(f"`{name}` string" for name in names))
        rows = reader.csv(files).select("*", F.col("_metadata.file_path").alias("source_file"), name.alias("source_name"))
        out = out.unionByName(rows, allowMissingColumns=True)
    return out


def read_json(
    spark: SparkSession, path: str, schema: StructType, corrupt_column: str = "_corrupt_record"
) -> DataFrame:
    """Raw JSON files under a fixed schema; malformed records keep their text in
    ``corrupt_column`` instead of failing the read."""
    full = StructType(list(schema.fields))
    if corrupt_column not in full.fieldNames():
        full = full.add(corrupt_column, "string")
    return (
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .json(path)
    )
