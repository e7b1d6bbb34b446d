"""Scalar column helpers: safe ratios, surrogate keys, clocks and labels.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing evaluates in Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL part when hashing a surrogate key, as the
# common warehouse surrogate-key macro does.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Upper bound of an open type-2 dimension version.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal read in the session zone (UTC for every job)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def clock_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``; NULL parts become a fixed text."""
    cols = [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_KEY_PART))
        for p in parts
    ]
    return F.md5(F.concat_ws("-", *cols))


def year_month(d: Column | str) -> Column:
    """A date or timestamp as ``yyyy-MM`` text."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")


def ratio(num: Column, den: Column, when_zero: Column | float | None = None) -> Column:
    """``num / den`` as a double; ``when_zero`` when the denominator is 0 or NULL, NULL when both are NULL.

    Mirrors the BI ``DIVIDE(a, b, alternate)`` convention, where a zero or blank
    denominator yields the alternate result instead of an error.
    """
    alt = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast("double")
    return F.when(num.isNull() & den.isNull(), F.lit(None)).when(den.isNull() | (den == 0), alt).otherwise(
        num.cast("double") / den.cast("double")
    )


def kpi_status(growth: Column) -> Column:
    """Dashboard label for a growth rate; NULL growth reads as 0.

    First match on the rate: >= 10% strong growth, >= 0 positive,
    >= -5% slight decline, anything lower a decline.
    """
    g = F.coalesce(growth, F.lit(0.0))
    return (
        F.when(g >= 0.10, "↑ Strong")
        .when(g >= 0.0, "↑ Positive")
        .when(g >= -0.05, "↓ Slight Decline")
        .otherwise("↓ Decline")
    )
