"""Keep one row per key under an explicit order.

``first_per_key`` is an arg-min aggregate: every row becomes a struct of its
columns as sort keys, and ``min`` of that struct per key is the winner. The row
is read back from its sort keys, so each value is shuffled once. Unlike
``row_number()`` over a window, the aggregate combines partially on the map
side, so a key holding a third of all rows is reduced inside every input task
before the shuffle instead of being sorted by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

ASC = "asc"
DESC = "desc"


def _ascending_key(df: DataFrame, name: str, direction: str) -> Column:
    c = F.col(name)
    if direction == ASC:
        return c
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return -c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    raise TypeError(f"descending order on {name} ({dtype.simpleString()}) is not supported")


def _from_ascending_key(df: DataFrame, name: str, direction: str, key: str) -> Column:
    """The value of column ``name`` from its sort key."""
    c = F.col(key)
    if direction == ASC:
        return c
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.timestamp_micros(-c).cast(dtype)
    return F.date_from_unix_date(-c) if isinstance(dtype, DateType) else -c


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str | Column, str]],
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` value: the first under ``order``.

    ``order`` lists ``(column, "asc" | "desc")`` pairs; NULLs sort last in
    either direction. A column may also be given as an expression aliased to a
    name. Rows still tied after ``order`` are told apart by their remaining
    columns in table order, ascending with NULLs last, so the choice is
    deterministic. Exact repeats collapse. Output columns are those of ``df``,
    in order, and then ``measures``, aggregates over all rows of the key by name.
    """
    cols = df.columns
    parts: list[Column] = []
    values = {c: F.col(c) for c in keys}
    work = df
    for i, (c, direction) in enumerate(order):
        if isinstance(c, Column):
            name = f"_o{i}"
            work = work.withColumn(name, c)
        else:
            name = c
            values.setdefault(c, _from_ascending_key(df, c, direction, f"w.k{i}"))
        parts.append(F.col(name).isNull().alias(f"n{i}"))
        parts.append(_ascending_key(work, name, direction).alias(f"k{i}"))
    for j, c in enumerate([c for c in cols if c not in values]):
        parts.append(F.col(c).isNull().alias(f"tn{j}"))
        parts.append(F.col(c).alias(f"tk{j}"))
        values[c] = F.col(f"w.tk{j}")
    winner = F.min(F.struct(*parts)).alias("w")
    measures = measures or {}
    found = work.groupBy(*keys).agg(winner, *(measure.alias(name) for name, measure in measures.items()))
    return found.select(*[values[c].alias(c) for c in cols], *measures)
