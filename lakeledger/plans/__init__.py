"""Runnable jobs.

Every job takes ``(spark, tables_dir)`` first, where ``tables_dir`` holds the
input tables as ``<name>.parquet``; other parameters have defaults. Jobs that
write tables take an optional output folder and otherwise use a fresh folder
under the shared ``spark.checkpoint.dir``. Each returns a DataFrame.
"""
