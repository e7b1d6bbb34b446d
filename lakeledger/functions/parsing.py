"""Strict parsers for text landed from raw files.

Raw order files carry every field as text. A value converts only when its
trimmed text has the declared shape; anything else becomes NULL instead of
failing the job (ANSI mode would raise on a plain cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of accepted text, after trimming spaces.
ORDER_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
FRACTION_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
INT_SHAPE = r"^-?[0-9]+$"
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?$"
NUMBER_SHAPE = r"^-?[0-9]+(\.[0-9]+)?$"


def _trimmed(c: Column | str) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def parse_order_timestamp(c: Column | str, fractions: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) as a timestamp.

    ``fractions`` also accepts up to six digits of a second. Impossible calendar values
    such as 30 February give NULL.
    """
    t = _trimmed(c)
    return F.when(t.rlike(FRACTION_TIMESTAMP_SHAPE if fractions else ORDER_TIMESTAMP_SHAPE), t.try_cast("timestamp"))


def is_order_timestamp_text(c: Column | str) -> Column:
    return parse_order_timestamp(c).isNotNull()


def parse_int_text(c: Column | str) -> Column:
    """An optional minus sign and digits as an int; NULL when it overflows."""
    t = _trimmed(c)
    return F.when(t.rlike(INT_SHAPE), t.try_cast("int"))


def is_int_text(c: Column | str) -> Column:
    return parse_int_text(c).isNotNull()


def parse_decimal_text(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text with at most ``scale`` decimals and ``precision - scale``
    integer digits as ``decimal(precision, scale)``."""
    t = _trimmed(c)
    shape = rf"^-?[0-9]{{1,{precision - scale}}}(\.[0-9]{{1,{scale}}})?$"
    return F.when(t.rlike(shape), t.try_cast(f"decimal({precision},{scale})"))


def is_decimal_text(c: Column | str, max_scale: int = 2) -> Column:
    """True when the trimmed text is a plain decimal with at most ``max_scale`` decimals."""
    t = _trimmed(c)
    return F.coalesce(t.rlike(rf"^-?[0-9]+(\.[0-9]{{1,{max_scale}}})?$"), F.lit(False))


def enforce_schema(df, schema):
    """Conform ``df`` to ``schema`` by column name: each declared column is
    taken from the column of the same name (case-insensitive, spaces trimmed)
    and cast with ``try_cast``, so unconvertible values become NULL instead of
    failing; declared columns the input lacks raise ``ValueError``; extra input
    columns are dropped."""
    from pyspark.sql.types import StructType

    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    by_name = {c.strip().lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(
        *[F.col(f"`{by_name[f.name.lower()]}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )
