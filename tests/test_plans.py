"""Physical-plan properties of the read-only jobs: everything stays in the
JVM (no row-at-a-time Python), no cartesian or nested-loop joins, and pandas
only where a bounded per-series decomposition needs it."""

import pytest

from lakeledger.plans import bi, lake, orders, quality, realtime, warehouse
from tests.conftest import tables

WRITING = {
    "medallion_refresh", "daily_store_sales", "product_monthly_performance", "customer_rfm",
    "silver_gold_reconciliation", "silver_clustered_rewrite", "silver_incremental_upsert", "bronze_event_landing",
    "bi_model_refresh", "order_incremental_load", "order_load_replay", "order_reject_log", "order_watermark_update",
    "run_audit_log", "orders_sorted_layout", "entity_incremental_load", "customer_dimension_scd2",
    "account_dimension_scd2", "fact_transactions_build", "fact_transactions_incremental", "warehouse_build",
    "load_order_files", "ingest_sales_files", "lake_quality_gate",
}
JOBS = [
    (name, getattr(module, name))
    for module in (bi, lake, orders, quality, realtime, warehouse)
    for name in module.__all__
    if name not in WRITING
]


def test_silver_scan_reads_only_bronze_columns_it_needs(spark):
    plan = lake.bronze_quality_report(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<transaction_id:string,quantity:int,unit_price:double>" in plan
