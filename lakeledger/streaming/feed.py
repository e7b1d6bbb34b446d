"""Parsing and validation of raw sales-event messages.

A message must be a JSON object. The 13 event fields are read by name
(extra fields are ignored) with strict JSON types: ``quantity`` a JSON
integer, ``unit_price`` and ``amount`` JSON numbers (kept as decimal(18,2)),
``event_timestamp`` an ISO 8601 UTC text (``Z`` or ``+00:00``, optional
fraction) and the others JSON strings. Ten fields are required; the product
name, payment method and cashier may be absent. Parsing uses Spark's VARIANT
functions, so type checks happen in the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event fields in order: (name, kind, required).
EVENT_FIELDS = [
    ("event_id", "string", True),
    ("transaction_id", "string", True),
    ("store_id", "string", True),
    ("region", "string", True),
    ("product_id", "string", True),
    ("product_name", "string", False),
    ("quantity", "int", True),
    ("unit_price", "money", True),
    ("amount", "money", True),
    ("currency", "string", True),
    ("payment_method", "string", False),
    ("cashier_id", "string", False),
    ("event_timestamp", "timestamp", True),
]

EVENT_COLUMNS = [f for f, _, _ in EVENT_FIELDS]

INGESTED_SCHEMA = (
    "feed_offset long, ingestion_time timestamp, event_id string, transaction_id string, "
    "store_id string, region string, product_id string, product_name string, quantity int, "
    "unit_price decimal(18,2), amount decimal(18,2), currency string, payment_method string, "
    "cashier_id string, event_timestamp timestamp"
)

QUARANTINE_SCHEMA = "feed_offset long, ingestion_time timestamp, body string, reasons array<string>"

# Digits beyond microseconds are cut off by the cast.
ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)$"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _typed(field: str, kind: str) -> tuple[Column, Column, Column]:
    """``(present, type_ok, value)`` for one field of the parsed message ``_v``."""
    raw = F.expr(f"variant_get(_v, '$.{field}')")
    present = raw.isNotNull() & ~F.expr(f"is_variant_null(variant_get(_v, '$.{field}'))")
    t = F.expr(f"schema_of_variant(variant_get(_v, '$.{field}'))")
    if kind == "string":
        value = F.expr(f"try_variant_get(_v, '$.{field}', 'string')")
        ok = t == "STRING"
    elif kind == "int":
        value = F.expr(f"try_variant_get(_v, '$.{field}', 'int')")
        ok = t.isin(INTEGER_TYPES) & value.isNotNull()
    elif kind == "money":
        value = F.expr(f"try_variant_get(_v, '$.{field}', 'decimal(18,2)')")
        ok = (t.isin(INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")) & value.isNotNull()
    else:
        text = F.expr(f"try_variant_get(_v, '$.{field}', 'string')")
        value = F.when(text.rlike(ISO_UTC), text.try_cast("timestamp"))
        ok = (t == "STRING") & value.isNotNull()
    return present, F.coalesce(ok, F.lit(False)), F.when(present & F.coalesce(ok, F.lit(False)), value)


def parse_events(feed: DataFrame) -> DataFrame:
    """Feed rows with the 13 typed fields and ``reasons`` (empty when valid).

    Reasons: ``malformed_json``, ``not_an_object``, ``wrong_type:<field>``,
    ``missing:<field>``.
    """
    parsed = feed.withColumn("_v", F.expr("try_parse_json(body)"))
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    checks, values = [], []
    for field, kind, required in EVENT_FIELDS:
        present, ok, value = _typed(field, kind)
        values.append(value.alias(field))
        checks.append(F.when(present & ~ok, F.lit(f"wrong_type:{field}")))
        if required:
            checks.append(F.when(~present, F.lit(f"missing:{field}")))
    reasons = (
        F.when(F.col("_v").isNull(), F.array(F.lit("malformed_json")))
        .when(~is_object, F.array(F.lit("not_an_object")))
        .otherwise(F.array_compact(F.array(*checks)))
    )
    return parsed.select("feed_offset", "ingestion_time", "body", *values, reasons.alias("reasons"))


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("reasons") == 0).select("feed_offset", "ingestion_time", *EVENT_COLUMNS)


def invalid_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("reasons") > 0).select("feed_offset", "ingestion_time", "body", "reasons")
