"""Table scans, file readers and sinks."""

from lakeledger.sources.landing import ingest_typed_files, land_files, read_raw
from lakeledger.sources.layout import sorted_layout, zorder_layout
from lakeledger.sources.sinks import (
    append_log,
    ensure_table,
    insert_new_rows,
    path_exists,
    read_partitioned,
    write_overwrite,
    write_partitioned,
)
from lakeledger.sources.tables import read_csv_text, read_json, read_table, table_path

__all__ = [
    "append_log",
    "ensure_table",
    "ingest_typed_files",
    "insert_new_rows",
    "land_files",
    "path_exists",
    "read_csv_text",
    "read_json",
    "read_raw",
    "read_table",
    "sorted_layout",
    "table_path",
    "write_overwrite",
    "read_partitioned",
    "write_partitioned",
    "zorder_layout",
]
