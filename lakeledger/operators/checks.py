"""Declarative data tests.

Each test reports failures instead of raising: a failing-rows frame for
inspection, and a count for the summary table. Tests on the same table that
look at single rows (not-null, expressions, accepted values) are counted in
one aggregate pass; uniqueness and relationships need a grouping or a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` held by more than one row, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no ``field`` of ``parent``."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def orphan_values(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Orphan child values with the number of child rows holding each."""
    return orphan_rows(child, col, parent, field).groupBy(col).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def expression_failures(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is false; NULL passes."""
    return df.where(F.coalesce(~condition, F.lit(False)))


def unaccepted_values(df: DataFrame, col: str, accepted: Iterable) -> DataFrame:
    """Non-null values of ``col`` outside ``accepted``, with their row counts."""
    accepted = list(accepted)
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(accepted))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


@dataclass(frozen=True)
class DataTest:
    """One declared test. ``kind`` is unique, not_null, relationships,
    expression or accepted_values; ``arg`` is the parent ``(frame, field)``,
    the condition, or the accepted values."""

    model: str
    column: str
    kind: str
    arg: object = None


def _row_test(test: DataTest) -> Column | None:
    c = F.col(test.column)
    if test.kind == "not_null":
        return c.isNull()
    if test.kind == "expression":
        return F.coalesce(~test.arg, F.lit(False))
    if test.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(test.arg))
    return None


def run_tests(models: dict[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """``(model, column_name, test, failures, status)`` for every test, in order."""
    parts: list[DataFrame] = []
    for model in dict.fromkeys(t.model for t in tests):
        df = models[model]
        row_tests = [(i, t) for i, t in enumerate(tests) if t.model == model and _row_test(t) is not None]
        if row_tests:
            counts = df.agg(*[F.count_if(_row_test(t)).alias(f"t{i}") for i, t in row_tests])
            parts.append(
                counts.select(
                    F.inline(
                        F.array(
                            *[
                                F.struct(
                                    F.lit(i).alias("idx"),
                                    F.col(f"t{i}").cast("long").alias("failures"),
                                )
                                for i, _ in row_tests
                            ]
                        )
                    )
                )
            )
    for i, t in enumerate(tests):
        if t.kind == "unique":
            failing = duplicate_values(models[t.model], t.column)
        elif t.kind == "relationships":
            parent, field = t.arg
            failing = orphan_rows(models[t.model], t.column, parent, field)
        else:
            continue
        parts.append(failing.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(F.lit(i).alias("idx"), "failures"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    labels = union.sparkSession.createDataFrame(
        [(i, t.model, t.column, t.kind) for i, t in enumerate(tests)],
        "idx int, model string, column_name string, test string",
    )
    return (
        labels.join(union, "idx")
        .orderBy("idx")
        .select(
            "model",
            "column_name",
            "test",
            "failures",
            F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
        )
    )


def constraint_report(
    raw: DataFrame,
    converted: dict[str, Column],
    key: str,
    not_null: list[str],
    max_length: dict[str, int],
    decimals: dict[str, tuple[int, int]],
) -> DataFrame:
    """Violations of a table definition, one ``(rule, column_name, failures,
    status)`` row per rule, zero counts included.

    ``converted`` gives each column's typed value (NULL when its text does not
    convert). Rules: ``unique`` on ``key`` (distinct non-null values held by
    more than one row); ``not_null`` (rows whose converted value is NULL);
    ``max_length_<n>`` (text longer than n); ``decimal_<p>_<s>`` (text that is a
    number but has more than s decimals or more than p - s integer digits).
    All row rules are counted in one aggregate pass.
    """
    rules: list[tuple[str, str, Column]] = [("not_null", c, converted[c].isNull()) for c in not_null]
    rules += [
        (f"max_length_{n}", c, F.coalesce(F.length(c) > n, F.lit(False))) for c, n in max_length.items()
    ]
    for c, (p, sc) in decimals.items():
        text = F.trim(F.col(c))
        is_number = F.coalesce(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), F.lit(False))
        fits = text.rlike(rf"^-?[0-9]{{1,{p - sc}}}(\.[0-9]{{1,{sc}}})?$")
        rules.append((f"decimal_{p}_{sc}", c, is_number & ~fits))
    counts = raw.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.lit(col).alias("column_name"),
                        F.col(f"r{i}").cast("long").alias("failures"),
                    )
                    for i, (rule, col, _) in enumerate(rules)
                ]
            )
        )
    )
    dupes = duplicate_values(raw, key).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit("unique").alias("rule"), F.lit(key).alias("column_name"), "failures"
    )
    return dupes.unionByName(stacked).select(
        "rule",
        "column_name",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def layer_checks(bronze_report: DataFrame, silver: DataFrame, stores: DataFrame, products: DataFrame, marts: DataFrame) -> DataFrame:
    """Failures of ten checks over the lake's layers: layer, check_name, failures, status.

    Silver rows are checked in one pass, joined to the two small reference tables;
    repeated ids are counted apart.
    """
    directory = stores.select(F.col("store_id").alias("_store"), F.col("region").alias("_region")).dropDuplicates(["_store"])
    catalog = products.select(F.col("product_id").alias("_product")).distinct()
    known = silver.join(directory, F.col("store_id") == F.col("_store"), "left").join(catalog, F.col("product_id") == F.col("_product"), "left")
    rows = known.agg(
        F.count_if(F.col("transaction_date").isNull()).alias("null_date"),
        F.count_if(F.col("_store").isNull()).alias("unknown_store"),
        F.count_if(F.col("_product").isNull()).alias("unknown_product"),
        F.count_if(F.col("_store").isNotNull() & ~F.col("region").eqNullSafe(F.col("_region"))).alias("wrong_region"),
    )
    repeated = silver.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").agg(F.count(F.lit(1)).alias("duplicate_id"))

    def listed(counts: DataFrame, layer: str, names: dict[str, str]) -> DataFrame:
        each = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(column).cast("long").alias("failures")) for column, name in names.items()))
        return counts.select(F.lit(layer).alias("layer"), F.inline(each))

    found = listed(bronze_report, "bronze", {"null_rows": "null_required", "negative_rows": "not_positive"})
    found = found.unionByName(listed(repeated, "silver", {"duplicate_id": "duplicate_id"}))
    found = found.unionByName(listed(rows, "silver", {name: name for name in rows.columns}))
    gold = marts.select(F.lit("gold").alias("layer"), F.col("mart").alias("check_name"), F.when(F.col("matched"), 0).otherwise(1).cast("long").alias("failures"))
    return found.unionByName(gold).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
