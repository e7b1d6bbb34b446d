import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeledger.operators.checks import DataTest, run_tests
from lakeledger.operators.warehouse import (
    CUSTOMER_TRACKED,
    STAGED_CUSTOMER_COLUMNS,
    build_fact,
    detect_changes,
    new_versions,
    scd2_apply,
    scd2_history,
)
from lakeledger.plans import warehouse
from tests.conftest import tables
from tests.frames import assert_same_rows, spark_rows
from tests.helpers import write_tables

CUSTOMER = "customer_id string, first_name string, last_name string, email string, phone string, segment string, country string, city string"
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)


def cust(cid, email="e", segment="S", country="UK", city="X"):
    return (cid, "f", "l", email, "p", segment, country, city)


def test_change_labels_follow_sql_inequality_unless_null_safe(spark):
    dim = spark.createDataFrame([cust("b"), cust("c"), cust("d")], CUSTOMER).withColumn("is_current", F.lit(1))
    src = spark.createDataFrame([cust("a"), cust("b", segment="T"), cust("c", city="Y"), cust("d", email=None)], CUSTOMER)
    plain = {r.customer_id: r.change_type for r in detect_changes(src, dim, "customer_id", CUSTOMER_TRACKED).collect()}
    assert plain == {"a": "NEW", "b": "CHANGED", "c": "UNCHANGED", "d": "UNCHANGED"}
    safe = detect_changes(src, dim, "customer_id", CUSTOMER_TRACKED, null_safe=True)
    assert {r.customer_id: r.change_type for r in safe.collect()}["d"] == "CHANGED"


def test_new_versions_only_versus_full_history(spark):
    first = spark.createDataFrame([cust("a"), cust("b")], CUSTOMER)
    second = spark.createDataFrame([cust("a", segment="T"), cust("b"), cust("c")], CUSTOMER)
    dim = new_versions(first, "customer_id", "customer_key", T1, STAGED_CUSTOMER_COLUMNS)
    literal = detect_changes(second, dim, "customer_id", CUSTOMER_TRACKED).where(F.col("change_type") != "UNCHANGED")
    assert literal.count() == 2
    full = scd2_apply(dim, second, "customer_id", "customer_key", CUSTOMER_TRACKED, T2, STAGED_CUSTOMER_COLUMNS)
    rows = full.collect()
    assert len(rows) == 4 and sum(r.is_current for r in rows) == 3
    closed = [r for r in rows if r.is_current == 0]
    assert closed[0].customer_id == "a" and closed[0].effective_to == T2


def test_one_pass_history_equals_step_by_step_application(spark):
    snaps = spark.read.parquet(f"{tables('odd')}/customer_snapshots.parquet")
    staged = warehouse.stage_customer_rows_all(snaps)
    steps = [(1, T1), (2, T2), (3, T3)]
    dim = None
    for n, at in steps:
        source = staged.where(F.col("snapshot_no") == n).drop("snapshot_no")
        dim = scd2_apply(dim, source, "customer_id", "customer_key", CUSTOMER_TRACKED, at, STAGED_CUSTOMER_COLUMNS)
    step_at = spark.createDataFrame(steps, "snapshot_no int, step_at timestamp")
    once = scd2_history(staged.join(step_at, "snapshot_no"), "customer_id", "customer_key", CUSTOMER_TRACKED, STAGED_CUSTOMER_COLUMNS)
    assert_same_rows(spark_rows(once.select(*dim.columns)), spark_rows(dim))
    again = scd2_apply(dim, staged.where(F.col("snapshot_no") == 3).drop("snapshot_no"), "customer_id", "customer_key",
                       CUSTOMER_TRACKED, dt.datetime(2024, 8, 1), STAGED_CUSTOMER_COLUMNS)
    assert again.count() == dim.count()


def test_dimension_laws(spark):
    dim = warehouse.customer_dimension(spark, tables("odd"))
    per_key = dim.groupBy("customer_id").agg(F.sum("is_current").alias("c")).where(F.col("c") != 1)
    assert per_key.count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.customer_id") == F.col("b.customer_id"))
        & (F.col("a.customer_key") != F.col("b.customer_key"))
        & (F.col("a.effective_from") < F.col("b.effective_to"))
        & (F.col("b.effective_from") < F.col("a.effective_to")),
    )
    assert overlaps.count() == 0


def test_unknown_customer_gets_null_key_and_fails_not_null_only(spark):
    staged = spark.createDataFrame(
        [("t1", "nobody", "A1", dt.datetime(2024, 3, 1), "DEBIT", Decimal("10.00"), "USD", Decimal("1.5"), "ONLINE", "POSTED")],
        "transaction_id string, customer_id string, account_id string, transaction_date timestamp, "
        "transaction_type string, amount decimal(18,2), currency_code string, exchange_rate decimal(18,6), "
        "channel string, status string",
    )
    dim_c = new_versions(spark.createDataFrame([cust("c1")], CUSTOMER), "customer_id", "customer_key", T1, STAGED_CUSTOMER_COLUMNS)
    dim_a = spark.createDataFrame([("A1", "k1", 1)], "account_id string, account_key string, is_current int")
    fact = build_fact(staged, dim_c, dim_a, T1)
    row = fact.first()
    assert row.customer_key is None and row.account_key == "k1" and row.transaction_date_key == 20240301
    assert row.amount_usd == Decimal("15.00000000")
    result = run_tests(
        {"fact": fact},
        [DataTest("fact", "customer_key", "not_null"), DataTest("fact", "customer_key", "relationships", (dim_c, "customer_key"))],
    ).collect()
    assert [(r.test, r.status) for r in result] == [("not_null", "fail"), ("relationships", "pass")]


def test_incremental_fact_equals_full_build(spark, scratch):
    full = spark_rows(warehouse.fact_transactions_build(spark, tables("odd"), f"{scratch}/a"))
    inc = spark_rows(warehouse.fact_transactions_incremental(spark, tables("odd"), f"{scratch}/b"))
    assert_same_rows(inc, full)
    rerun = spark_rows(warehouse.fact_transactions_incremental(spark, tables("odd"), f"{scratch}/b"))
    assert_same_rows(rerun, full)


def test_incremental_fact_goes_on_inside_a_started_month(spark, scratch):
    names = ("customer_snapshots", "account_snapshots", "fin_transactions")
    part = {name: spark.read.parquet(f"{tables('odd')}/{name}.parquet") for name in names}
    part["fin_transactions"] = part["fin_transactions"].where("transaction_date < timestamp '2024-03-15 00:00:00'")
    warehouse.fact_transactions_incremental(spark, write_tables(spark, f"{scratch}/part", part), f"{scratch}/lake")
    second = warehouse.fact_transactions_incremental(spark, tables("odd"), f"{scratch}/lake")
    full = warehouse.fact_transactions_build(spark, tables("odd"), f"{scratch}/full")
    assert_same_rows(spark_rows(second), spark_rows(full))


def test_monthly_runs_share_one_staging_pass(spark, scratch, monkeypatch):
    """Restated transactions leave their old month, rows without a date stay out, and missing ids count as one."""
    def paid(tid, at, status="POSTED", amount=1):
        return (tid, "a", "x", at, "DEBIT", Decimal(amount), " usd ", Decimal("2"), "ATM", status)

    jan, feb, mar, apr = (dt.datetime(2024, month, 5) for month in range(1, 5))
    first = [paid("1", jan), paid("1", jan), paid("2", jan, "PENDING"), paid("3", jan), paid("2", feb), paid(None, feb), paid("4", None)]
    later = [paid("2", mar, "REVERSED"), paid("3", apr, amount=7), paid(None, apr, amount=8), paid("5", feb)]
    accounts = spark.createDataFrame([(1, "x", "a", "T", dt.date(2020, 1, 1))], "snapshot_no int, account_id string, customer_id string, account_type string, opened_on date")
    customers = spark.createDataFrame([(1, T1, *cust("a"))], f"snapshot_no int, extracted_at timestamp, {CUSTOMER}")
    passes = []
    stage = warehouse.stage_transaction_rows
    monkeypatch.setattr(warehouse, "stage_transaction_rows", lambda *args: passes.append(1) or stage(*args))

    def load(transactions, name):
        rows = spark.createDataFrame(
            transactions, "transaction_id string, customer_id string, account_id string, transaction_date timestamp, transaction_type string, "
            "amount decimal(18,2), currency_code string, exchange_rate decimal(18,6), channel string, status string",
        )
        folder = write_tables(spark, f"{scratch}/{name}", {"customer_snapshots": customers, "account_snapshots": accounts, "fin_transactions": rows})
        fact = warehouse.fact_transactions_incremental(spark, folder, f"{scratch}/lake").collect()
        runs = [r.month for r in spark.read.parquet(f"{scratch}/lake/fact_transactions/_runs").orderBy("version").collect()]
        return sorted((r.transaction_id or "", r.transaction_date, r.status, r.amount_usd) for r in fact), runs

    found, runs = load(first, "first")
    assert found == [("", feb, "POSTED", 2), ("1", jan, "POSTED", 2), ("2", feb, "POSTED", 2), ("3", jan, "POSTED", 2)]
    assert runs == ["2024-01", "2024-02"] and len(passes) == 1
    found, runs = load(first + later, "second")
    assert found == [("", apr, "POSTED", 16), ("1", jan, "POSTED", 2), ("2", mar, "REVERSED", 2), ("3", apr, "POSTED", 14)]
    assert runs == ["2024-01", "2024-02", "2024-03", "2024-04"] and len(passes) == 2


def flows(spark, folder, extracts):
    """Flows of one customer and account that change with each extract, given the first ``extracts`` of them."""
    times = [T1, T2, T3][:extracts]
    customers = [(n + 1, at, *cust("a", segment=f"S{n}")) for n, at in enumerate(times)]
    accounts = [(n + 1, "x", "a", f"T{n // 2}", dt.date(2020, 1, 1)) for n in range(extracts)]
    moments = [T1 - dt.timedelta(microseconds=1), T1, T2 - dt.timedelta(microseconds=1), T2, T2, T3]
    transactions = [
        (str(n), "a" if n != 4 else "unknown", "x" if n != 1 else None, at, "DEBIT", Decimal(n + 1), "USD", Decimal("0.5") if n != 2 else None, "ATM", "POSTED")
        for n, at in enumerate(moments)
    ]
    write_tables(spark, folder, {
        "customer_snapshots": spark.createDataFrame(customers, f"snapshot_no int, extracted_at timestamp, {CUSTOMER}"),
        "account_snapshots": spark.createDataFrame(accounts, "snapshot_no int, account_id string, customer_id string, account_type string, opened_on date"),
        "fin_transactions": spark.createDataFrame(
            transactions + transactions[:1],
            "transaction_id string, customer_id string, account_id string, transaction_date timestamp, transaction_type string, "
            "amount decimal(18,2), currency_code string, exchange_rate decimal(18,6), channel string, status string",
        ),
    })
    return {tuple(row) for row in warehouse.finance_flows_by_segment(spark, folder).collect()}


def test_flows_take_the_version_in_force_and_keep_it(spark, scratch):
    found = flows(spark, scratch, 3)
    assert found == {
        ("2023-12", None, None, "POSTED", 1, 1, Decimal("0.5")),
        ("2024-01", "S0", None, "POSTED", 1, 1, Decimal("1.0")),
        ("2024-03", "S0", "T0", "POSTED", 1, 1, None),
        ("2024-04", "S1", "T0", "POSTED", 1, 1, Decimal("2.0")),
        ("2024-04", None, "T0", "POSTED", 1, 1, Decimal("2.5")),
        ("2024-07", "S2", "T1", "POSTED", 1, 1, Decimal("3.0")),
    }
    earlier = flows(spark, f"{scratch}/earlier", 2)
    assert {row for row in earlier if row[0] < "2024-07"} == {row for row in found if row[0] < "2024-07"}
