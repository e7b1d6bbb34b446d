"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeledger.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read, and read it back.

    The table lies in the shared folder named by ``spark.checkpoint.dir``, so a lost
    executor costs no work done before it.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
