"""Finance star schema: staging, type-2 dimensions, calendar and the fact.

Type-2 dimensions keep every version of an entity with a half-open validity
range ``[effective_from, effective_to)``; the open version ends on
9999-12-31 and carries ``is_current = 1``. Applying a snapshot closes the
current version of every entity whose tracked columns changed and opens a new
one; entities absent from the snapshot are left as they are, and reapplying a
snapshot adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeledger.functions import OPEN_END, clock_text, surrogate_key, ts_literal, year_month
from lakeledger.operators.dedup import ASC, DESC, first_per_key
from lakeledger.session import reuse

STAGED_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "segment", "country", "city",
]
CUSTOMER_TRACKED = ["email", "segment", "country"]
ACCOUNT_TRACKED = ["account_type", "customer_id"]

STAGED_TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "account_id", "transaction_date", "transaction_type",
    "amount", "currency_code", "exchange_rate", "channel", "status",
]

# Which restatement of a transaction wins when two share the latest date.
STATUS_PRECEDENCE = ["REVERSED", "POSTED", "PENDING"]

FACT_COLUMNS = [
    "transaction_key", "transaction_id", "customer_key", "account_key", "transaction_date_key",
    "transaction_date", "transaction_type", "amount", "currency_code", "amount_usd", "channel",
    "status", "etl_loaded_at",
]


def stage_customers(snapshots: DataFrame, snapshot: int) -> DataFrame:
    """One row per customer of one extract: latest extraction, then smallest phone."""
    rows = snapshots.where(F.col("snapshot_no") == snapshot)
    winner = first_per_key(
        rows.select("extracted_at", *STAGED_CUSTOMER_COLUMNS),
        ["customer_id"],
        [("extracted_at", DESC), ("phone", ASC)],
    )
    return winner.select(*STAGED_CUSTOMER_COLUMNS)


def _status_rank(c: Column) -> Column:
    rank = F.lit(len(STATUS_PRECEDENCE))
    for i, s in reversed(list(enumerate(STATUS_PRECEDENCE))):
        rank = F.when(c == s, F.lit(i)).otherwise(rank)
    return rank


def stage_transactions(raw: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """One row per transaction id: latest date, then status precedence;
    currency codes trimmed and upper-cased. With ``batch``, columns that name the
    batch of a row, each batch is staged by itself."""
    cleaned = raw.select(
        *batch,
        *[
            F.upper(F.trim("currency_code")).alias("currency_code") if c == "currency_code" else F.col(c)
            for c in STAGED_TRANSACTION_COLUMNS
        ]
    )
    return first_per_key(
        cleaned,
        [*batch, "transaction_id"],
        [("transaction_date", DESC), (_status_rank(F.col("status")).alias("_rank"), ASC)],
    )


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current") == 1)


def _differs(a: str, b: str, null_safe: bool) -> Column:
    if null_safe:
        return ~F.col(a).eqNullSafe(F.col(b))
    return F.coalesce(F.col(a) != F.col(b), F.lit(False))


def detect_changes(
    source: DataFrame, dim: DataFrame, key: str, tracked: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Source rows labelled ``NEW``, ``CHANGED`` or ``UNCHANGED`` against the
    current dimension rows. Without ``null_safe`` a comparison with NULL counts
    as no difference, as SQL ``<>`` does."""
    cur = current_rows(dim).select(
        F.col(key).alias("_cur_key"), *[F.col(c).alias(f"_cur_{c}") for c in tracked]
    )
    joined = source.join(cur, source[key] == cur["_cur_key"], "left")
    changed = F.greatest(*[_differs(c, f"_cur_{c}", null_safe) for c in tracked]) if len(tracked) > 1 else _differs(
        tracked[0], f"_cur_{tracked[0]}", null_safe
    )
    label = (
        F.when(F.col("_cur_key").isNull(), "NEW").when(changed, "CHANGED").otherwise("UNCHANGED")
    )
    return joined.select(*source.columns, label.alias("change_type"))


def new_versions(rows: DataFrame, key: str, key_name: str, now: dt.datetime, columns: Sequence[str]) -> DataFrame:
    """Open versions stamped ``now``, keyed by MD5 of the id and the time."""
    stamp = ts_literal(now)
    return rows.select(
        surrogate_key(F.col(key), clock_text(stamp)).alias(key_name),
        *columns,
        stamp.alias("effective_from"),
        ts_literal(OPEN_END).alias("effective_to"),
        F.lit(1).alias("is_current"),
    )


def scd2_apply(
    dim: DataFrame | None,
    source: DataFrame,
    key: str,
    key_name: str,
    tracked: Sequence[str],
    now: dt.datetime,
    columns: Sequence[str],
) -> DataFrame:
    """The dimension after applying one snapshot at time ``now`` (NULL equals NULL).

    ``source`` holds one row per ``key``. Returns every version: history,
    untouched current versions, versions closed at ``now`` and new versions.
    """
    if dim is None:
        return new_versions(source, key, key_name, now, columns)
    labelled = detect_changes(source, dim, key, tracked, null_safe=True)
    opened = labelled.where(F.col("change_type").isin("NEW", "CHANGED"))
    changed_keys = labelled.where(F.col("change_type") == "CHANGED").select(key)
    current = current_rows(dim)
    closed = current.join(changed_keys, key, "left_semi").select(
        *[
            ts_literal(now).alias("effective_to")
            if c == "effective_to"
            else F.lit(0).alias("is_current")
            if c == "is_current"
            else F.col(c)
            for c in dim.columns
        ]
    )
    kept = current.join(changed_keys, key, "left_anti")
    history = dim.where(F.col("is_current") != 1)
    fresh = new_versions(opened, key, key_name, now, columns).select(*dim.columns)
    return history.unionByName(kept).unionByName(closed).unionByName(fresh)


def scd2_history(
    staged: DataFrame,
    key: str,
    key_name: str,
    tracked: Sequence[str],
    columns: Sequence[str],
    step_col: str = "step_at",
) -> DataFrame:
    """Every version produced by applying ordered snapshots one after another.

    ``staged`` holds one row per key and snapshot with its step time in
    ``step_col``. Applying snapshots in order opens a version when a key first
    appears or when its tracked values differ (NULL equals NULL) from its
    current version. Between two versions the tracked values do not change
    and absent snapshots leave the version alone, so the current version's
    tracked values are always those of the key's previous present snapshot:
    comparing each row with that one row gives the same versions as the
    step-by-step application, in one pass. Each key has one row per snapshot,
    so its window is small however many rows the key has elsewhere.
    """
    by_key = Window.partitionBy(key).orderBy(step_col)
    same = [F.col(c).eqNullSafe(F.lag(c).over(by_key)) for c in tracked]
    first = F.lag(step_col).over(by_key).isNull()
    unchanged = same[0]
    for cond in same[1:]:
        unchanged = unchanged & cond
    versions = staged.withColumn("_opens", first | ~unchanged).where(F.col("_opens"))
    nxt = F.lead(step_col).over(by_key)
    return versions.select(
        surrogate_key(F.col(key), clock_text(F.col(step_col))).alias(key_name),
        *columns,
        F.col(step_col).alias("effective_from"),
        F.coalesce(nxt, ts_literal(OPEN_END)).alias("effective_to"),
        F.when(nxt.isNull(), 1).otherwise(0).alias("is_current"),
    )


def with_version_in_force(rows: DataFrame, dim: DataFrame, key: str, moment: str, columns: Sequence[str]) -> DataFrame:
    """Rows with ``columns`` of the type-2 version of their ``key`` that was in force at ``moment``.

    A version holds from ``effective_from`` until just before ``effective_to``; the columns
    are null where no version does. The join is one on the key, whose few versions are then
    told apart by time, so rows are neither sorted by key nor spread over a range of times;
    a key with very many rows is split like in any other join.
    """
    versions = dim.select(F.col(key).alias("_key"), *columns, "effective_from", "effective_to")
    in_force = (
        (rows[key] == versions["_key"]) & (rows[moment] >= versions["effective_from"]) & (rows[moment] < versions["effective_to"])
    )
    return rows.join(versions, in_force, "left").drop("_key", "effective_from", "effective_to")


def finance_flows(staged: DataFrame, dim_customer: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Monthly number of transactions and customers, and USD amount, by the customer's
    segment and the account's type when each transaction happened, and by status.

    Unknown customers and accounts form groups of their own. ``amount_usd`` covers the
    transactions whose amount and rate are known.
    """
    known = with_version_in_force(staged, dim_customer, "customer_id", "transaction_date", ["segment"])
    known = with_version_in_force(known, dim_account, "account_id", "transaction_date", ["account_type"])
    return known.groupBy(year_month("transaction_date").alias("year_month"), "segment", "account_type", "status").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum(F.col("amount") * F.col("exchange_rate")).cast("decimal(38,8)").alias("amount_usd"),
    )


def calendar(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with an ``yyyyMMdd``
    integer key, year, quarter, month, day, ISO day of week and Monday week start."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date")
    )
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        ((F.dayofweek("full_date") + 5) % 7 + 1).alias("day_of_week"),
        F.date_trunc("week", F.col("full_date")).cast("date").alias("week_start"),
    )


def date_key(d: Column) -> Column:
    """A date as its ``yyyyMMdd`` integer key."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def build_fact(
    staged: DataFrame, dim_customer: DataFrame, dim_account: DataFrame, now: dt.datetime
) -> DataFrame:
    """The transaction fact: surrogate key, current dimension keys (NULL when
    unknown), UTC date key, USD amount at the row's own rate, load time."""
    cust = current_rows(dim_customer).select(F.col("customer_id").alias("_cid"), "customer_key")
    acct = current_rows(dim_account).select(F.col("account_id").alias("_aid"), "account_key")
    joined = (
        staged.join(cust, staged["customer_id"] == cust["_cid"], "left")
        .join(acct, staged["account_id"] == acct["_aid"], "left")
    )
    return joined.select(
        surrogate_key("transaction_id").alias("transaction_key"),
        "transaction_id",
        "customer_key",
        "account_key",
        date_key(F.to_date("transaction_date")).alias("transaction_date_key"),
        "transaction_date",
        "transaction_type",
        "amount",
        "currency_code",
        (F.col("amount") * F.col("exchange_rate")).alias("amount_usd"),
        "channel",
        "status",
        ts_literal(now).alias("etl_loaded_at"),
    )


def monthly_balances(raw: DataFrame) -> DataFrame:
    """Money in, money out and the running balance in USD of every account and month.

    Posted transactions with an account count, each once. An account has a row for each
    month from its first one to the latest month of all, quiet months included. Amounts
    are exact; without an amount or a rate a transaction is only counted.
    """
    ties = ["account_id", "transaction_type", "amount", "exchange_rate"]
    rank = F.when(F.col("status").isNotNull(), _status_rank(F.col("status"))).alias("_rank")
    once = first_per_key(raw.select(*STAGED_TRANSACTION_COLUMNS), ["transaction_id"], [("transaction_date", DESC), (rank, ASC), *((c, ASC) for c in ties)])
    usd = F.coalesce(F.col("amount") * F.col("exchange_rate"), F.lit(0))

    money_in, money_out = (F.coalesce(F.col("transaction_type").isin(*kinds), F.lit(False)) for kinds in (("CREDIT", "REFUND"), ("DEBIT", "FEE")))

    def total(value: Column) -> Column:
        return F.sum(value.otherwise(0)).cast("decimal(38,8)")

    month = (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("month")
    flows = once.where("status = 'POSTED' and account_id is not null").groupBy("account_id", month).agg(
        F.count(F.lit(1)).alias("transactions"), total(F.when(money_in, usd)).alias("inflow_usd"), total(F.when(money_out, usd)).alias("outflow_usd"),
        total(F.when(money_in, usd).when(money_out, -usd)).alias("net_usd"),
    )
    flows = reuse(flows)
    in_order = Window.partitionBy("account_id").orderBy("month")  # a row per active month
    last = F.coalesce(F.lead("month").over(in_order) - 1, flows.select(F.max("month")).scalar())
    balance = F.sum("net_usd").over(in_order).cast("decimal(38,8)")
    filled = flows.select("*", balance.alias("balance_usd"), last.alias("last")).withColumn("at", F.explode(F.sequence("month", "last")))

    def when_active(name: str) -> Column:
        return F.when(F.col("at") == F.col("month"), F.col(name)).otherwise(F.lit(0)).cast(filled.schema[name].dataType).alias(name)

    return filled.select(
        "account_id",
        F.date_format(F.make_date((F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)), "yyyy-MM").alias("year_month"),
        when_active("transactions"), when_active("inflow_usd"), when_active("outflow_usd"), "balance_usd",
    )
