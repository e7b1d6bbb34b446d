"""Layout rewrites that let readers skip files by Parquet min/max statistics.

* ``sorted_layout`` range-partitions and sorts by a list of columns, so a
  range predicate on the first column touches few files.
* ``zorder_layout`` co-locates rows that are near on several columns at once
  by interleaving the bits of per-column range buckets (a Z-order curve).

Both rewrite into a new location and keep every row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.sources.sinks import with_folder_values

# Rows sampled per column to place the range-bucket boundaries.
BOUNDARY_SAMPLE_ROWS = 20_000


def _file_count(df: DataFrame, rows_per_file: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_file))


def sorted_layout(
    df: DataFrame,
    cols: Sequence[str],
    path: str,
    rows_per_file: int = 1_000_000,
    fmt: str = "parquet",
) -> None:
    """Rewrite ``df`` to ``path`` range-ordered and sorted by ``cols``."""
    files = _file_count(df, rows_per_file)
    (
        df.repartitionByRange(files, *cols)
        .sortWithinPartitions(*cols)
        .write.format(fmt)
        .mode("overwrite")
        .save(path)
    )


def _range_bucket(df: DataFrame, col: str, buckets: int, total: int) -> Column:
    """Bucket index 0..buckets-1 of ``col`` from sampled quantile boundaries.

    Only the sorted boundary values (at most ``buckets - 1``) reach the driver.
    """
    fraction = min(1.0, BOUNDARY_SAMPLE_ROWS / max(total, 1))
    sample = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).sample(fraction, seed=17)
    ranked = sample.select(
        "v", F.percent_rank().over(_whole_sample_order()).alias("p")
    )
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = (
        ranked.groupBy(F.floor(F.col("p") * buckets).alias("b"))
        .agg(F.min("v").alias("lo"))
        .where(F.col("b") > 0)
        .orderBy("b")
        .limit(len(cuts))
        .collect()
    )
    values = sorted({r["lo"] for r in bounds})
    if not values:
        return F.lit(0)
    terms = [F.when(F.col(col) >= F.lit(v), 1).otherwise(0) for v in values]
    return reduce(lambda a, b: a + b, terms)


def _whole_sample_order():
    from pyspark.sql.window import Window

    # The sample is capped at BOUNDARY_SAMPLE_ROWS rows, so one ordered pass over it is bounded.
    return Window.orderBy("v")


def interleave_bits(cols: Sequence[Column], bits: int) -> Column:
    """Z-order value: bit ``i`` of column ``j`` goes to bit ``i * len(cols) + j``."""
    n = len(cols)
    terms = []
    for i in range(bits):
        for j, c in enumerate(cols):
            bit = F.shiftright(c.cast("long"), i).bitwiseAND(F.lit(1))
            terms.append(F.shiftleft(bit, i * n + (n - 1 - j)))
    return reduce(lambda a, b: a.bitwiseOR(b), terms)


def zorder_layout(
    df: DataFrame,
    cols: Sequence[str],
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 1_000_000,
    bits: int = 6,
    fmt: str = "parquet",
    sample_from: DataFrame | None = None,
    min_tasks: int = 1,
) -> None:
    """Rewrite ``df`` to ``path`` clustered on ``cols`` along a Z-order curve.

    Each column is cut into ``2**bits`` range buckets; the bucket numbers are
    bit-interleaved and the rows range-partitioned and sorted on the result, so
    each output file covers a compact box of the key space.

    Bucket boundaries and the file count come from ``sample_from`` when given:
    a cheap-to-scan frame with the same key distribution (for example the
    stored input of an expensive ``df``), so ``df`` is computed only once.

    Output is split into ``ceil(rows / rows_per_file)`` key ranges, so a
    rewrite compacts small files. ``min_tasks`` raises the number of ranges to
    use more cores when write time matters more than file count (a range
    boundary inside a partition folder adds one file there).
    """
    source = sample_from if sample_from is not None else df
    total = source.count()
    files = max(1, math.ceil(total / rows_per_file))
    files = max(files, min_tasks)
    z = interleave_bits([_range_bucket(source, c, 2**bits, total) for c in cols], bits)
    keyed = with_folder_values(df.withColumn("_z", z), partition_by)
    order = [*partition_by, "_z", *cols]
    out = keyed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_z")
    writer = out.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
